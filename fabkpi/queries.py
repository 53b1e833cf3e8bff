"""Ready-made jobs: each takes (spark, root) and returns a DataFrame.

``root`` is a folder holding the nine run tables as ``<table>.parquet``.
Jobs that write (ingest, load, export, refresh, streams) write below the
shared folder named by ``spark.checkpoint.dir`` and return what they wrote.
Views and reports take a ``scenario_id``, which then filters every scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabkpi.plans import reports as R
from fabkpi.plans import summary as S
from fabkpi.plans import views as V
from fabkpi.sources.tables import FACTS, TABLES, read_warehouse, table_path

BASELINE_SCENARIO = "BASE-T365-WP080"


def _wh(spark: SparkSession, root: str, scenario_id: str | None = None):
    return read_warehouse(spark, root, scenario_id)


# ---------------------------------------------------------------- base views


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Store a view partitioned by scenario below the shared folder and read it back."""
    from fabkpi.session import scratch_path
    from fabkpi.sources import store

    return store.materialize(df, scratch_path(spark, name))


def work_order_lifecycle(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    """The order view, stored partitioned by scenario for the reports that reuse it."""
    return _stored(spark, "work_order_lifecycle", V.work_order_lifecycle(_wh(spark, root, scenario_id)))


def production_step_execution(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    """The step view, stored partitioned by scenario for the reports that reuse it."""
    return _stored(spark, "production_step_execution", V.production_step_execution(_wh(spark, root, scenario_id)))


def machine_utilization(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return V.machine_utilization(_wh(spark, root, scenario_id))


def machine_utilization_pct(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return V.machine_utilization_pct(_wh(spark, root, scenario_id))


def machine_yield_report(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return V.machine_yield_report(_wh(spark, root, scenario_id))


def machine_failure_summary(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return V.machine_failure_summary(_wh(spark, root, scenario_id))


def interrupted_time_by_machine(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return V.machine_interrupted_time(_wh(spark, root, scenario_id)).select(
        "scenario_id", "machine_id", "total_process_f", "total_final_stretch_f", "total_downtime_f"
    )


def route_positions_by_machine(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return V.machine_route_positions(_wh(spark, root, scenario_id))


def time_calendar(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return V.time_calendar(_wh(spark, root, scenario_id))


# ----------------------------------------------------------------- KPI views


def kpi_cycle_time_performance(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return V.kpi_cycle_time_from_events(_wh(spark, root, scenario_id))


def kpi_work_order_lead_time(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return V.kpi_work_order_lead_time(V.order_facts(_wh(spark, root, scenario_id)))


def kpi_work_order_ontime_delivery(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return V.kpi_work_order_ontime_delivery(V.order_facts(_wh(spark, root, scenario_id)))


def kpi_throughput_machine(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return V.kpi_throughput_machine(V.production_step_execution(_wh(spark, root, scenario_id)))


def kpi_throughput_daily(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return V.kpi_throughput_daily(V.work_order_lifecycle(_wh(spark, root, scenario_id)))


def kpi_throughput_product(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return V.kpi_throughput_product(V.work_order_lifecycle(_wh(spark, root, scenario_id)))


# ------------------------------------------------------------------- reports


def scenario_comparison(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    """The scenario summary, stored partitioned by scenario so a lookup reads one folder."""
    return _stored(spark, "scenario_comparison", S.scenario_comparison(_wh(spark, root, scenario_id)))


def scenario_summary_history(spark: SparkSession, root: str) -> DataFrame:
    """Each scenario's summary after each delivery of its facts."""
    from fabkpi.plans import history
    from fabkpi.session import scratch_path

    wh, folder = _wh(spark, root), scratch_path(spark, "summary-history")
    history.add_deliveries(wh, folder)
    return history.summary_history(wh, folder)


def scenario_kpis(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    wh = _wh(spark, root)
    if scenario_id is None:
        row = S.busiest_scenario(wh).first()
        if row is None:
            return S.scenario_comparison(wh).limit(0)
        scenario_id = row[0]
    return S.scenario_kpis(wh, scenario_id)


def scenario_delta_vs_baseline(spark: SparkSession, root: str, baseline: str = BASELINE_SCENARIO) -> DataFrame:
    return S.scenario_delta_vs_baseline(S.scenario_comparison(_wh(spark, root)), baseline)


def scenario_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return S.scenario_sensitivity(S.scenario_comparison(wh), wh)


def arrival_rate(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return R.arrival_rate(_wh(spark, root, scenario_id).orders())


def completion_rate(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return R.completion_rate(_wh(spark, root, scenario_id).orders())


def order_starts_by_day(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return R.order_starts_by_day(_wh(spark, root, scenario_id).orders())


def machine_cycle_time(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return R.machine_cycle_time(V.kpi_cycle_time_from_events(_wh(spark, root, scenario_id)))


def family_on_time_rate(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return R.family_on_time_rate(V.kpi_work_order_ontime_delivery(V.order_facts(_wh(spark, root, scenario_id))))


def daily_throughput(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return R.daily_throughput(V.kpi_throughput_daily(V.work_order_lifecycle(_wh(spark, root, scenario_id))))


def family_throughput(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return R.family_throughput(V.kpi_throughput_product(V.work_order_lifecycle(_wh(spark, root, scenario_id))))


def machine_throughput(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return R.machine_throughput(_wh(spark, root, scenario_id))


def longest_work_orders(spark: SparkSession, root: str, k: int = 20, scenario_id: str | None = None) -> DataFrame:
    return R.longest_work_orders(V.kpi_work_order_lead_time(V.order_facts(_wh(spark, root, scenario_id))), k)


def lead_time_by_family_priority(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return R.lead_time_by_family_priority(V.kpi_work_order_lead_time(V.order_facts(_wh(spark, root, scenario_id))))


def lead_time_by_completion_date(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return R.lead_time_by_completion_date(V.kpi_work_order_lead_time(V.order_facts(_wh(spark, root, scenario_id))))


def lead_time_percentiles_by_family(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return R.lead_time_percentiles_by_family(V.kpi_work_order_lead_time(V.order_facts(_wh(spark, root, scenario_id))))


def mean_time_between_failures(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return R.mean_time_between_failures(_wh(spark, root, scenario_id))


def machine_downtime_ratio(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return R.machine_downtime_ratio(_wh(spark, root, scenario_id))


def flow_efficiency(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return R.flow_efficiency(V.order_facts(_wh(spark, root, scenario_id)))


def machine_capacity_efficiency(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return R.machine_capacity_efficiency(_wh(spark, root, scenario_id))


def machine_type_capacity_efficiency(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return R.machine_type_capacity_efficiency(V.machine_utilization_pct(_wh(spark, root, scenario_id)))


def bottleneck_machines(spark: SparkSession, root: str, threshold: float = 0.85, scenario_id: str | None = None) -> DataFrame:
    return R.bottleneck_machines(_wh(spark, root, scenario_id), threshold)


def machine_oee(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return R.machine_oee(_wh(spark, root, scenario_id))


def scrap_by_route_step(spark: SparkSession, root: str, scenario_id: str | None = None) -> DataFrame:
    return R.scrap_by_route_step(_wh(spark, root, scenario_id))


# -------------------------------------------------------------------- checks


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import checks

    return checks.check_unique_keys(_wh(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import checks

    return checks.check_foreign_keys(_wh(spark, root))


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import checks

    return checks.check_required_columns(_wh(spark, root))


def check_time_order(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import checks

    return checks.check_time_order(_wh(spark, root))


def check_unit_balance(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import checks

    return checks.check_unit_balance(_wh(spark, root))


def check_machine_overlap(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import checks

    return checks.check_machine_overlap(_wh(spark, root))


def check_route_conformance(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import checks

    return checks.check_route_conformance(_wh(spark, root))


def check_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """List the faults that each delivery brought or repaired, and return their numbers per check."""
    from fabkpi.operators import deliveries
    from fabkpi.session import scratch_path

    wh, folder = _wh(spark, root), scratch_path(spark, "delivery-faults")
    deliveries.delivery_changes(deliveries.fault_spans(wh)).write.parquet(folder)
    return deliveries.check_deliveries(wh, spark.read.parquet(folder))


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import checks
    from fabkpi.session import scratch_path

    return checks.quarantine(_wh(spark, root), scratch_path(spark, "quarantine"))


# ---------------------------------------------------------------------- flow


def dispatch_list(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import flow

    return flow.dispatch_list(_wh(spark, root))


def release_groups(spark: SparkSession, root: str, group_size: int = 5) -> DataFrame:
    from fabkpi.operators import flow

    return flow.release_groups(_wh(spark, root), group_size)


def release_schedule(spark: SparkSession, root: str) -> DataFrame:
    """When each order enters the plant, from the calls in ``root/release_call.parquet``."""
    from fabkpi.operators import flow

    return flow.release_schedule(_wh(spark, root), spark.read.parquet(f"{root}/release_call.parquet"))


def split_batches(spark: SparkSession, root: str, max_batches: int = 5) -> DataFrame:
    from fabkpi.operators import flow

    return flow.split_batches(_wh(spark, root).orders(), max_batches)


def wip_timeline(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import flow

    return flow.wip_timeline(_wh(spark, root))


def daily_wip_peak(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import flow

    return flow.daily_wip_peak(flow.wip_timeline(_wh(spark, root)))


def step_queue_wait(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import flow

    return flow.step_queue_wait(_wh(spark, root))


def order_route_delay(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import flow

    return flow.order_route_delay(_wh(spark, root))


def queue_wait_by_machine_type(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import flow

    wh = _wh(spark, root)
    return flow.queue_wait_by_machine_type(flow.step_queue_wait(wh), wh)


def expected_step_yield(spark: SparkSession, root: str, penalty: float = 0.02, floor: float = 0.85) -> DataFrame:
    from fabkpi.operators import flow

    return flow.expected_step_yield(_wh(spark, root), penalty, floor).select(
        "scenario_id", "work_order_id", "batch_id", "step_number", "num_failures",
        "expected_yield", "observed_yield", "yield_gap",
    )


def machine_daily_utilization(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import flow

    return flow.machine_daily_utilization(_wh(spark, root))


def work_order_event_log(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import flow

    return flow.work_order_event_log(_wh(spark, root))


def capacity_vs_demand(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import machines

    return machines.capacity_vs_demand(_wh(spark, root))


def machine_oee_by_shift(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import machines

    return machines.machine_oee_by_shift(_wh(spark, root))


def scrap_control_chart(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import machines

    return machines.scrap_control_chart(_wh(spark, root))


def shifting_bottleneck(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import machines

    return machines.shifting_bottleneck(_wh(spark, root))


def generate_work_orders(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    from fabkpi.operators.generate import generate_work_orders as generate

    wh = _wh(spark, root)
    return generate(wh.rows("dim_product"), wh.table("fact_work_order"), n, seed)


# ---------------------------------------------------------------------- fits


def yield_commonality(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import machines

    return machines.yield_commonality(_wh(spark, root))


def calibrate_run_config(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import fits

    return fits.calibrate_run_config(_wh(spark, root))


def weibull_failure_fit(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import fits

    return fits.weibull_failure_fit(_wh(spark, root))


def failure_survival_curve(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import fits

    return fits.failure_survival_curve(_wh(spark, root))


def repair_time_fit(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import fits

    return fits.repair_time_fit(_wh(spark, root))


def failure_type_pareto(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import fits

    return fits.failure_type_pareto(_wh(spark, root))


def failure_impact_index(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import fits

    return fits.failure_impact_index(_wh(spark, root))


def approx_distinct_orders_per_machine(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import fits

    return fits.approx_distinct_orders_per_machine(_wh(spark, root))


def approx_lead_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import fits

    return fits.approx_lead_time_quantiles(V.kpi_work_order_lead_time(V.order_facts(_wh(spark, root))))


def step_yield_model(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import models

    return models.step_yield_model(_wh(spark, root))


def lead_time_model(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.operators import models

    return models.lead_time_model(_wh(spark, root))


# ------------------------------------------------------------ sources, sinks


def publish_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Publish the facts delivered on each date as a version, and return what each version holds and changed."""
    from fabkpi.session import scratch_path
    from fabkpi.sources import versions

    wh, folder = _wh(spark, root), scratch_path(spark, "versions")
    versions.publish(spark, folder, {name: wh.table(name) for name in FACTS}, F.to_date("created_at"))
    return versions.version_history(spark, folder)


def ingest_warehouse(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.session import scratch_path
    from fabkpi.sources import store

    return store.ingest(_wh(spark, root), scratch_path(spark, "warehouse"))


def export_run_files(spark: SparkSession, root: str, run_id: str = "run 0001", compress: bool = False) -> DataFrame:
    from fabkpi.session import scratch_path
    from fabkpi.sources import files

    return files.export_run(_wh(spark, root), scratch_path(spark, "export"), run_id, compress)


def export_report_pack(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.session import scratch_path
    from fabkpi.sources import files

    return files.report_pack(_wh(spark, root), scratch_path(spark, "reports"))


def refresh_materialized_views(spark: SparkSession, root: str) -> DataFrame:
    from fabkpi.session import scratch_path
    from fabkpi.sources import store

    return store.refresh_views(_wh(spark, root), scratch_path(spark, "views"))


def stored_summary(spark: SparkSession, root: str) -> DataFrame:
    """The scenario summary of the tables below ``root``, computed anew only after one of them has changed."""
    from fabkpi.session import checkpoint_root
    from fabkpi.sources import store

    state = store.files_state(spark, [table_path(root, name) for name in TABLES])
    return store.stored_once(S.scenario_comparison(_wh(spark, root)), f"{checkpoint_root(spark)}/fabkpi-summary-{state}")


def scenario_summary_lookup(spark: SparkSession, root: str, scenario_id: str = BASELINE_SCENARIO) -> DataFrame:
    """One scenario's row of the stored summary."""
    return S.scenario_summary_lookup(stored_summary(spark, root), scenario_id)
