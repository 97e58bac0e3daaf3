"""DuckDB statements of what some jobs return, used to test them.

Each ``sql/<query>.sql`` states one job's result over the stored tables
registered as views under their own names, computed with DuckDB's JSON
functions from the base columns. Jobs whose result depends on rules DuckDB
cannot state the same way (variant typing of nested entries, anchored
windows, streams) have no entry.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def _load(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def _window(reducer: str) -> str:
    samples = _load("window_samples")
    return (
        f"SELECT peer_id, msg, target, name, {reducer} AS time, '' AS \"values\", created_at "
        f"FROM ({samples}) GROUP BY peer_id, msg, target, name, created_at"
    )


ORACLE_SQL: dict[str, str] = {
    name: _load(name)
    for name in [
        "list_nodes", "logged_peers", "log_stats", "daily_log_counts", "node_hosts", "list_benchmark_events",
        "benchmark_intervals", "register_connections", "round_series", "peer_count_series",
        "profiling_targets", "latest_network_state", "drop_orphan_connections", "expire_logs",
    ]
}
ORACLE_SQL["window_min"] = _window("min(time)")
ORACLE_SQL["window_max"] = _window("max(time)")
ORACLE_SQL["window_mean"] = _window("CAST((sum(CAST(time AS HUGEINT)) // count(time)) AS BIGINT)")
ORACLE_SQL["window_median"] = _window("list_sort(list(time))[count(time) // 2 + 1]")
ORACLE_SQL["window_p90"] = _window("list_sort(list(time))[(count(time) * 9) // 10 + 1]")
