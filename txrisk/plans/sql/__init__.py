"""Reference SQL (DuckDB dialect) of the jobs whose output SQL can state.

Each ``<name>.sql`` file is a brute-force formulation of one job over the
input tables, used to test the Spark plans. Some read shared steps as views
(``valid_transactions``, ``feature_store``, ``profile_refresh``,
``card_gold``, ``transaction_gold``, ``audit_log``, ``checked_events``); ``standalone`` inlines those as common table
expressions so the statement needs only the input tables.
"""

from __future__ import annotations

from importlib import resources

SHARED_STEPS = ["valid_transactions", "feature_store", "profile_refresh", "card_gold", "transaction_gold",
                "audit_log", "checked_events", "replay_decisions", "decision_rows", "service_decisions", "current_transactions",
                "review_verdicts", "case_status", "parse_verdicts"]


def text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def _body(name: str) -> str:
    lines = [line for line in text(name).splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def standalone(name: str) -> str:
    """The reference SQL of ``name`` with the shared steps it reads inlined."""
    body = _body(name)
    needed = {s for s in SHARED_STEPS if s != name and s in body}
    while True:
        more = {t for s in needed for t in SHARED_STEPS if t != s and t in _body(s)} - needed
        if not more:
            break
        needed |= more
    used = [s for s in SHARED_STEPS if s in needed]
    if not used:
        return body
    ctes = ",\n".join(f"{s} AS (\n{_body(s)}\n)" for s in used)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
