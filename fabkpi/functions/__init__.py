"""Column expressions and distributed building blocks shared by the views and reports."""
