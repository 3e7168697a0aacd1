"""Access to the library's reference SQL files, and the DuckDB views they build on."""

from __future__ import annotations

from importlib import resources

from tests.conftest import duck_for

# Reference queries that other reference queries read as views, in dependency order.
VIEWS = ["valid_transactions", "feature_store", "profile_refresh", "card_gold", "transaction_gold",
         "audit_log", "checked_events", "replay_decisions", "decision_rows", "service_decisions", "current_transactions", "review_verdicts",
         "case_status", "parse_verdicts"]


def sql(name: str) -> str:
    return resources.files("txrisk.plans.sql").joinpath(f"{name}.sql").read_text()


def register_valid(con) -> None:
    con.execute("CREATE OR REPLACE VIEW valid_transactions AS " + sql("valid_transactions"))


def reference_db(tables_dir: str):
    con = duck_for(tables_dir)
    for view in VIEWS:
        con.execute(f"CREATE OR REPLACE VIEW {view} AS " + sql(view))
    return con
