"""Every query with reference SQL matches it, on clean and on odd tables."""

from __future__ import annotations

import pytest
from compare import data_dir, duck, same_rows

from fabkpi import queries as Q
from fabkpi.reference_sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference(spark, folder, name):
    root = data_dir(folder)
    df = getattr(Q, name)(spark, root)
    got = df.collect()
    con = duck(root)
    res = con.execute(SQL[name])
    cols = [d[0] for d in res.description]
    assert cols == df.columns, f"columns {df.columns} != {cols}"
    msg = same_rows(got, res.fetchall())
    assert not msg, msg
