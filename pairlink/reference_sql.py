"""Reference SQL for the jobs whose exact result SQL can state.

Each ``<job>.sql`` file lies beside the module that computes the job. The SQL is
DuckDB dialect over the stored tables registered as views under their names
(``link_pairs``, ``pair_lines``, ``matcher_scores``, ``link_models``,
``experiment_runs``, ``source_records``); tests run it next to the Spark job and compare the results.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("pairlink.operators", "pairlink.sources", "pairlink.plans", "pairlink.streaming")


def reference_sql() -> dict[str, str]:
    """{job name: SQL text} for every job with reference SQL."""
    out: dict[str, str] = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
