"""Reference SQL (DuckDB dialect) for the checks and order-flow operators, used to test them.

Each constant is one self-contained query over the nine tables registered as
views under their own names; the shared pieces come from the views' reference.
"""

from fabkpi.plans.reference import (
    _DISTINCT,
    _NORM,
    _ORDERS,
    _date,
)
from fabkpi.sources.tables import KEY, LINKS, TABLES, required_columns

_SCEN = """
scen AS (
  SELECT * FROM dim_scenario
  QUALIFY row_number() OVER (PARTITION BY scenario_id ORDER BY created_at DESC NULLS LAST, scenario_name) = 1)"""

def _repeat_sql(name: str) -> str:
    if name == "dim_scenario":
        return (
            "SELECT 'dim_scenario' AS table_name, 'primary_key' AS rule, scenario_id, scenario_id AS key_value, "
            "count(*) AS occurrences FROM (SELECT DISTINCT * FROM dim_scenario) WHERE scenario_id IS NOT NULL "
            "GROUP BY ALL HAVING count(*) > 1"
        )
    k = KEY[name]
    return (
        f"SELECT '{name}' AS table_name, 'primary_key' AS rule, scenario_id, CAST({k} AS VARCHAR) AS key_value, "
        f"count(*) AS occurrences FROM (SELECT DISTINCT * FROM {name}) "
        f"WHERE scenario_id IS NOT NULL AND {k} IS NOT NULL GROUP BY scenario_id, {k} HAVING count(*) > 1"
    )

CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    [_repeat_sql(n) for n in TABLES]
    + [
        "SELECT 'fact_production_event' AS table_name, 'unique_batch' AS rule, scenario_id, "
        "CAST(batch_id AS VARCHAR) AS key_value, count(*) AS occurrences "
        "FROM (SELECT DISTINCT * FROM fact_production_event) "
        "WHERE scenario_id IS NOT NULL AND batch_id IS NOT NULL GROUP BY scenario_id, batch_id HAVING count(*) > 1"
    ]
)

def _link_sql(child: str, col: str, parent: str) -> str:
    if parent == "dim_scenario":
        exists = "SELECT 1 FROM dim_scenario p WHERE p.scenario_id = c.scenario_id"
    else:
        exists = f"SELECT 1 FROM {parent} p WHERE p.scenario_id = c.scenario_id AND p.{KEY[parent]} = c.{col}"
    return (
        f"SELECT DISTINCT '{child}' AS table_name, '{col}' AS column_name, c.scenario_id, "
        f"CAST(c.{KEY[child]} AS VARCHAR) AS row_key, CAST(c.{col} AS VARCHAR) AS missing_value "
        f"FROM {child} c WHERE c.scenario_id IS NOT NULL AND c.{col} IS NOT NULL AND NOT EXISTS ({exists})"
    )

CHECK_FOREIGN_KEYS_SQL = "\nUNION\n".join(_link_sql(*link) for link in LINKS)

CHECK_REQUIRED_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, '{c}' AS column_name, scenario_id, CAST({KEY[n]} AS VARCHAR) AS row_key, "
    f"count(*) AS occurrences FROM {n} WHERE {c} IS NULL GROUP BY ALL"
    for n in TABLES
    for c in required_columns(n)
)

CHECK_TIME_ORDER_SQL = """
SELECT DISTINCT 'fact_production_event' AS table_name, 'step_interval' AS rule, scenario_id,
       CAST(event_id AS VARCHAR) AS row_key FROM fact_production_event WHERE process_start > process_end
UNION
SELECT DISTINCT 'fact_production_event', 'cycle_time', scenario_id, CAST(event_id AS VARCHAR)
FROM fact_production_event WHERE actual_cycle_time <= 0
UNION
SELECT DISTINCT 'fact_work_order', 'due_date', scenario_id, work_order_id FROM fact_work_order
WHERE due_date <= start_date"""

CHECK_UNIT_BALANCE_SQL = f"""WITH {_DISTINCT}, {_ORDERS},
reps AS (
  SELECT scenario_id, work_order_id, step_number, units_approved AS rep FROM qual
  QUALIFY row_number() OVER (PARTITION BY scenario_id, work_order_id, step_number
                             ORDER BY event_time DESC NULLS LAST, quality_id DESC,
                                      units_approved DESC NULLS LAST) = 1),
steps AS (
  SELECT *, lag(rep) OVER w AS prev, row_number() OVER w = 1 AS lowest
  FROM reps WINDOW w AS (PARTITION BY scenario_id, work_order_id ORDER BY step_number)),
rows AS (
  SELECT q.*, CASE WHEN s.lowest THEN o.planned_quantity ELSE s.prev END AS expected
  FROM qual q
  LEFT JOIN steps s ON q.scenario_id = s.scenario_id AND q.work_order_id = s.work_order_id
   AND q.step_number = s.step_number
  LEFT JOIN orders o ON q.scenario_id = o.scenario_id AND q.work_order_id = o.work_order_id),
found AS (
  SELECT 'balance' AS rule, * FROM rows WHERE units_approved + units_scrapped <> initial_quantity
  UNION ALL
  SELECT 'carry', * FROM rows WHERE initial_quantity <> expected)
SELECT rule, scenario_id, quality_id, min(work_order_id) AS work_order_id, min(step_number) AS step_number
FROM found GROUP BY rule, scenario_id, quality_id"""

CHECK_MACHINE_OVERLAP_SQL = f"""WITH {_DISTINCT}
SELECT scenario_id, machine_id, event_id, process_start, prev_end - process_start AS overlap_seconds
FROM (SELECT *, max(process_end) OVER (PARTITION BY scenario_id, machine_id
                  ORDER BY process_start, process_end, event_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
      FROM prod WHERE machine_id IS NOT NULL AND process_start IS NOT NULL AND process_end IS NOT NULL)
WHERE process_start < prev_end"""

CHECK_ROUTE_CONFORMANCE_SQL = f"""WITH {_DISTINCT}, {_ORDERS},
planned AS (
  SELECT DISTINCT r.scenario_id, o.work_order_id, r.process_route_id
  FROM route r JOIN process p ON r.scenario_id = p.scenario_id AND r.process_id = p.process_id
  JOIN orders o ON p.scenario_id = o.scenario_id AND p.product_id = o.product_id),
executed AS (SELECT scenario_id, work_order_id, process_route_id, count(*) AS n FROM prod GROUP BY ALL)
SELECT 'missing_step' AS rule, * FROM planned p WHERE NOT EXISTS (
  SELECT 1 FROM executed e WHERE e.scenario_id = p.scenario_id AND e.work_order_id = p.work_order_id
   AND e.process_route_id = p.process_route_id)
UNION
SELECT 'extra_step', e.scenario_id, e.work_order_id, e.process_route_id FROM executed e WHERE NOT EXISTS (
  SELECT 1 FROM planned p WHERE e.scenario_id = p.scenario_id AND e.work_order_id = p.work_order_id
   AND e.process_route_id = p.process_route_id)
UNION
SELECT 'repeated_step', scenario_id, work_order_id, process_route_id FROM executed WHERE n > 1
UNION
SELECT 'wrong_machine_type', x.scenario_id, x.work_order_id, x.process_route_id
FROM prod x JOIN machine m ON x.scenario_id = m.scenario_id AND x.machine_id = m.machine_id
JOIN route r ON x.scenario_id = r.scenario_id AND x.process_route_id = r.process_route_id
WHERE m.machine_type <> r.machine_type"""

SPLIT_BATCHES_SQL = f"""WITH {_ORDERS},
b AS (SELECT scenario_id, work_order_id, planned_quantity AS q, least(5, planned_quantity) AS n,
             unnest(generate_series(1, least(5, planned_quantity))) AS batch_number
      FROM orders WHERE planned_quantity > 0)
SELECT scenario_id, work_order_id, CAST(batch_number AS INTEGER) AS batch_number,
       CAST(q // n + CASE WHEN batch_number <= q % n THEN 1 ELSE 0 END AS INTEGER) AS batch_quantity
FROM b"""

WIP_TIMELINE_SQL = f"""WITH {_ORDERS}, {_SCEN},
moves AS (
  SELECT scenario_id, work_order_start_time AS t, 1 AS d FROM orders
  UNION ALL SELECT scenario_id, work_order_end_time, -1 FROM orders),
deltas AS (SELECT scenario_id, t AS sim_time, sum(d) AS delta FROM moves WHERE t IS NOT NULL GROUP BY ALL),
run AS (SELECT *, sum(delta) OVER (PARTITION BY scenario_id ORDER BY sim_time ROWS UNBOUNDED PRECEDING) AS wip
        FROM deltas)
SELECT r.scenario_id, r.sim_time, CAST(r.delta AS BIGINT) AS delta, CAST(r.wip AS BIGINT) AS wip,
       coalesce(s.wip_limit > 0 AND r.wip >= s.wip_limit, false) AS at_limit
FROM run r LEFT JOIN scen s ON r.scenario_id = s.scenario_id"""

DAILY_WIP_PEAK_SQL = f"""WITH w AS ({WIP_TIMELINE_SQL})
SELECT scenario_id, {_date('min(sim_time)')} AS sim_date, max(wip) AS peak_wip, arg_max(wip, sim_time) AS end_wip,
       count(*) AS changes, sum(CAST(at_limit AS BIGINT)) AS limit_hits
FROM w GROUP BY scenario_id, floor(sim_time / 86400)"""

STEP_QUEUE_WAIT_SQL = f"""WITH {_DISTINCT}, {_ORDERS},
s AS (SELECT *, lag(process_end) OVER w AS prev_end, row_number() OVER w = 1 AS first
      FROM prod WINDOW w AS (PARTITION BY scenario_id, work_order_id ORDER BY step_number NULLS LAST, process_start NULLS LAST,
                                event_id NULLS LAST, process_end NULLS LAST, created_at NULLS FIRST, machine_id NULLS LAST))
SELECT s.scenario_id, s.event_id, s.work_order_id, s.step_number, s.machine_id,
       s.process_start - CASE WHEN s.first THEN o.work_order_start_time ELSE s.prev_end END AS queue_wait
FROM s LEFT JOIN orders o ON s.scenario_id = o.scenario_id AND s.work_order_id = o.work_order_id"""

QUEUE_WAIT_BY_MACHINE_TYPE_SQL = f"""WITH {_ORDERS}, q AS ({STEP_QUEUE_WAIT_SQL})
SELECT q.scenario_id, m.machine_type, count(*) AS steps, avg(queue_wait) AS mean_wait,
       quantile_cont(queue_wait, 0.9) AS p90_wait, max(queue_wait) AS max_wait,
       avg(CASE WHEN queue_wait > 0 THEN 1.0 ELSE 0.0 END) AS share_waiting
FROM q LEFT JOIN machine m ON q.scenario_id = m.scenario_id AND q.machine_id = m.machine_id
WHERE queue_wait IS NOT NULL GROUP BY ALL"""

MACHINE_DAILY_UTILIZATION_SQL = f"""WITH {_DISTINCT},
d AS (SELECT scenario_id, machine_id, process_start, process_end,
             unnest(generate_series(CAST(floor(process_start / 86400) AS BIGINT),
                                    CAST(ceil(process_end / 86400) AS BIGINT) - 1)) AS day
      FROM prod WHERE machine_id IS NOT NULL AND process_start IS NOT NULL AND process_end IS NOT NULL
       AND process_start < process_end),
o AS (SELECT *, least(process_end, (day + 1) * 86400.0) - greatest(process_start, day * 86400.0) AS busy FROM d)
SELECT scenario_id, machine_id, DATE '2025-01-01' + CAST(day AS INTEGER) AS sim_date,
       sum(busy) AS busy_seconds, sum(busy) / 86400 AS utilization
FROM o WHERE busy > 0 GROUP BY scenario_id, machine_id, day"""

_DISPATCH_ROWS = f"""{_ORDERS},
droute AS (SELECT DISTINCT * FROM dim_process_route),
dproc AS (SELECT DISTINCT * FROM dim_process),
drows AS (
  SELECT r.scenario_id, o.work_order_id, p.product_id, r.process_id, r.process_route_id, r.step_number,
         r.machine_type, r.step_cycle_time, o.start_date, o.priority, o.planned_quantity
  FROM droute r LEFT JOIN dproc p ON r.scenario_id = p.scenario_id AND r.process_id = p.process_id
  LEFT JOIN orders o ON p.scenario_id = o.scenario_id AND p.product_id = o.product_id)"""

DISPATCH_LIST_SQL = f"""WITH {_DISPATCH_ROWS}
SELECT scenario_id,
       row_number() OVER (PARTITION BY scenario_id ORDER BY work_order_id NULLS LAST, start_date NULLS LAST,
                          priority NULLS LAST, step_number NULLS LAST, process_route_id NULLS LAST) AS dispatch_rank,
       work_order_id, product_id, process_id, process_route_id, step_number, machine_type, step_cycle_time,
       start_date, priority, planned_quantity
FROM drows"""

RELEASE_GROUPS_SQL = f"""WITH {_DISPATCH_ROWS},
per AS (SELECT scenario_id, work_order_id, count(*) AS num_steps FROM drows
        WHERE work_order_id IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY scenario_id ORDER BY work_order_id) AS n FROM per)
SELECT scenario_id, work_order_id, CAST(ceil(n / 5.0) AS BIGINT) AS group_id,
       CAST((n - 1) % 5 + 1 AS INTEGER) AS position_in_group, num_steps
FROM ranked"""

FAILURE_TYPE_PARETO_SQL = f"""WITH {_DISTINCT}, {_ORDERS},
t AS (
  SELECT d.scenario_id, m.machine_type, {_NORM.format(c='d.failure_type')} AS failure_type,
         count(*) AS num_failures, sum(d.failure_end - d.failure_start) AS downtime_seconds
  FROM down d LEFT JOIN machine m ON d.scenario_id = m.scenario_id AND d.machine_id = m.machine_id
  GROUP BY ALL),
r AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS rank,
         downtime_seconds / nullif(sum(downtime_seconds) OVER (PARTITION BY scenario_id, machine_type), 0) AS share
  FROM t WINDOW w AS (PARTITION BY scenario_id, machine_type ORDER BY downtime_seconds DESC NULLS LAST,
                      failure_type NULLS LAST))
SELECT scenario_id, machine_type, failure_type, num_failures, downtime_seconds, rank, share,
       sum(share) OVER (PARTITION BY scenario_id, machine_type ORDER BY rank ROWS UNBOUNDED PRECEDING)
         AS cumulative_share
FROM r"""

REPAIR_TIME_FIT_SQL = f"""WITH {_DISTINCT},
r AS (SELECT scenario_id, {_NORM.format(c='failure_type')} AS failure_type, failure_end - failure_start AS repair
      FROM down WHERE failure_end > failure_start)
SELECT scenario_id, failure_type, count(*) AS n, avg(ln(repair)) AS mu, stddev_pop(ln(repair)) AS sigma,
       quantile_cont(repair, 0.5) AS median_repair, max(repair) AS max_repair
FROM r GROUP BY ALL"""

WORK_ORDER_EVENT_LOG_SQL = """
WITH o AS (
  SELECT * FROM fact_work_order
  QUALIFY row_number() OVER (PARTITION BY scenario_id, work_order_id ORDER BY created_at DESC NULLS LAST,
    work_order_start_time DESC NULLS LAST, work_order_end_time DESC NULLS LAST) = 1),
p AS (SELECT DISTINCT * FROM fact_production_event),
d AS (SELECT DISTINCT * FROM fact_downtime_event),
q AS (SELECT DISTINCT * FROM fact_quality_event),
e(scenario_id, work_order_id, event_time, activity, turn, machine_id, process_route_id, source_id) AS (
  SELECT scenario_id, work_order_id, work_order_start_time, 'released', 1, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT FROM o
  UNION ALL SELECT scenario_id, work_order_id, work_order_end_time, 'finished', 7, NULL, NULL, NULL FROM o
  UNION ALL SELECT scenario_id, work_order_id, process_start, 'step_started', 5, machine_id, process_route_id, event_id FROM p
  UNION ALL SELECT scenario_id, work_order_id, process_end, 'step_ended', 3, machine_id, process_route_id, event_id FROM p
  UNION ALL SELECT scenario_id, work_order_id, failure_start, 'failed', 6, machine_id, process_route_id, downtime_id FROM d
  UNION ALL SELECT scenario_id, work_order_id, failure_end, 'repaired', 2, machine_id, process_route_id, downtime_id FROM d
  UNION ALL SELECT scenario_id, work_order_id, event_time, 'inspected', 4, machine_id, process_route_id, quality_id FROM q)
SELECT scenario_id, work_order_id, row_number() OVER w AS position, event_time, activity, machine_id, process_route_id,
  source_id, event_time - lag(event_time) OVER w AS seconds_since_previous
FROM e WHERE event_time IS NOT NULL
WINDOW w AS (PARTITION BY scenario_id, work_order_id ORDER BY event_time, turn, source_id NULLS FIRST,
  machine_id NULLS FIRST, process_route_id NULLS FIRST)"""

SCRAP_CONTROL_CHART_SQL = """
WITH r AS (
  SELECT scenario_id, machine_id, DATE '2025-01-01' + CAST(floor(event_time / 86400) AS INTEGER) AS sim_date,
    sum(units_scrapped) / sum(initial_quantity) AS scrap_rate
  FROM (SELECT DISTINCT * FROM fact_quality_event)
  WHERE event_time IS NOT NULL AND initial_quantity > 0 AND units_scrapped BETWEEN 0 AND initial_quantity
  GROUP BY ALL),
m AS (SELECT *, abs(scrap_rate - lag(scrap_rate) OVER (PARTITION BY scenario_id, machine_id ORDER BY sim_date)) AS step FROM r),
c AS (SELECT scenario_id, machine_id, avg(scrap_rate) AS center, 2.66 * avg(step) AS margin FROM m GROUP BY ALL)
SELECT scenario_id, machine_id, sim_date, scrap_rate, center,
  CASE WHEN margin IS NOT NULL THEN greatest(0, center - margin) END AS lower_limit, center + margin AS upper_limit,
  CASE WHEN scrap_rate > center + margin + 1e-9 THEN 'high'
    WHEN margin IS NOT NULL AND scrap_rate < greatest(0, center - margin) - 1e-9 THEN 'low' ELSE 'none' END AS signal
FROM r JOIN c USING (scenario_id, machine_id)"""

CAPACITY_VS_DEMAND_SQL = """
WITH o AS (
  SELECT * FROM fact_work_order
  QUALIFY row_number() OVER (PARTITION BY scenario_id, work_order_id ORDER BY created_at DESC NULLS LAST,
    work_order_start_time DESC NULLS LAST, product_id DESC NULLS LAST) = 1),
proc AS (SELECT DISTINCT scenario_id, process_id, product_id FROM dim_process),
route AS (SELECT DISTINCT scenario_id, process_route_id, process_id, machine_type, step_cycle_time FROM dim_process_route),
need AS (
  SELECT o.scenario_id, machine_type, sum(step_cycle_time) AS work FROM o
  JOIN proc USING (scenario_id, product_id) JOIN route USING (scenario_id, process_id) GROUP BY ALL),
have AS (SELECT scenario_id, machine_type, count(DISTINCT machine_id) AS machines FROM dim_machine GROUP BY ALL),
n AS (SELECT scenario_id, count(*) AS orders, max(work_order_start_time) AS last_release FROM o GROUP BY ALL),
t AS (
  SELECT scenario_id, machine_type, coalesce(machines, 0) AS machines, CAST(coalesce(work, 0) AS BIGINT) AS work_seconds,
    86400.0::DOUBLE * coalesce(machines, 0) * coalesce(orders, 0) / nullif(coalesce(work, 0), 0) AS capacity_per_day,
    86400.0::DOUBLE * orders / nullif(last_release, 0) AS demand_per_day
  FROM have FULL JOIN need USING (scenario_id, machine_type) LEFT JOIN n USING (scenario_id))
SELECT *, demand_per_day / nullif(capacity_per_day, 0) AS load,
  coalesce(capacity_per_day = min(capacity_per_day) OVER (PARTITION BY scenario_id), false) AS is_ceiling
FROM t"""

FAILURE_SURVIVAL_CURVE_SQL = """
WITH d AS (SELECT DISTINCT * FROM fact_downtime_event),
p AS (SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM fact_production_event) WHERE process_start < process_end),
m AS (SELECT scenario_id, machine_id, min(machine_type) AS machine_type FROM dim_machine GROUP BY ALL),
done AS (
  SELECT p.scenario_id, p.machine_id, any_value(p.process_end) - coalesce(max(d.failure_end), any_value(p.process_start)) AS run_time
  FROM p LEFT JOIN d ON d.scenario_id = p.scenario_id AND d.work_order_id = p.work_order_id
    AND d.process_route_id = p.process_route_id AND d.machine_id = p.machine_id
    AND d.failure_end BETWEEN p.process_start AND p.process_end
  GROUP BY p.n, p.scenario_id, p.machine_id),
r AS (SELECT scenario_id, machine_id, run_time, 0 AS failed FROM done
  UNION ALL SELECT scenario_id, machine_id, usage_duration, 1 FROM d),
l AS (SELECT scenario_id, machine_type, run_time, sum(failed) AS failures, count(*) AS runs
  FROM r JOIN m USING (scenario_id, machine_id) WHERE run_time > 0 GROUP BY ALL),
a AS (SELECT *, sum(runs) OVER (PARTITION BY scenario_id, machine_type ORDER BY run_time DESC) AS at_risk FROM l)
SELECT scenario_id, machine_type, run_time, CAST(failures AS BIGINT) AS failures, CAST(at_risk AS BIGINT) AS at_risk,
  product(1 - failures / at_risk) OVER (PARTITION BY scenario_id, machine_type ORDER BY run_time) AS survival
FROM a WHERE failures > 0"""
