"""Signalling audit jobs over the audit sheet, switch MML dumps and exchange printouts of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolens.operators import signalling as G
from telcolens.plans import storage
from telcolens.plans.storage import publish
from telcolens.session import new_run_folder
from telcolens.sources import switch_dumps as D
from telcolens.sources.tables import read_table


def _lists(spark: SparkSession, folder: str) -> DataFrame:
    return G.split_audit_grid(read_table(spark, folder, "audit_grid"))


def _dumps(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "switch_dump_lines")


def _reconcile(spark: SparkSession, folder: str) -> DataFrame:
    lines = _dumps(spark, folder)
    return G.reconcile_gt(_lists(spark, folder), D.resolve_mml_gt_rows(lines), _printout(spark, folder))


def split_audit_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The audit sheet's 2-PC, 3-PC and GT lists."""
    return _lists(spark, folder)


def available_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes free for reservation."""
    return G.available_codes(_lists(spark, folder))


def audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Listed, defined and free codes per audit list."""
    return G.audit_summary(_lists(spark, folder))


def search_columns(spark: SparkSession, folder: str, term: str = "free to use|^msc") -> DataFrame:
    """Case-insensitive pattern search over the audit lists."""
    return G.search_columns(_lists(spark, folder), term, ["code", "status", "node", "comment"])


def extract_mml_groups(spark: SparkSession, folder: str) -> DataFrame:
    """GT groups and their origin point codes from the MML dumps."""
    return D.extract_mml_groups(_dumps(spark, folder))


def extract_mml_gt(spark: SparkSession, folder: str) -> DataFrame:
    """Global-title definitions from the MML dumps."""
    return D.extract_mml_gt(_dumps(spark, folder))


def resolve_mml_gt(spark: SparkSession, folder: str) -> DataFrame:
    """MML global titles with their group's origin point code."""
    return D.resolve_mml_gt(_dumps(spark, folder))


def _printout(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved printout GTs. The printouts are parsed once and stored, since three kinds of rows are joined."""
    path = f"{new_run_folder(spark, 'printouts')}/entries"
    publish(D.printout_entries(_dumps(spark, folder)), path)
    return D.resolve_entries(spark.read.parquet(path))


def extract_printout_gt(spark: SparkSession, folder: str) -> DataFrame:
    """Global title to routing case pairs from the exchange printouts."""
    return D.extract_printout_gt(_dumps(spark, folder))


def extract_printout_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Point codes of each routing case from the exchange printouts."""
    return D.extract_printout_routes(_dumps(spark, folder))


def extract_printout_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Point code to node name pairs from the exchange printouts."""
    return D.extract_printout_nodes(_dumps(spark, folder))


def resolve_printout_gt(spark: SparkSession, folder: str) -> DataFrame:
    """Printout global titles resolved to point codes and node names."""
    return _printout(spark, folder).select("gt", "gtrc", "pc", "node", F.col("file_name").alias("source"))


def reconcile_gt(spark: SparkSession, folder: str) -> DataFrame:
    """Three-way GT reconciliation of audit sheet, MML dumps and printouts."""
    return _reconcile(spark, folder)


def gt_reconciliation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Total, OK and issue counts of the GT reconciliation."""
    return G.gt_reconciliation_summary(_reconcile(spark, folder))


def filter_gt_issues(spark: SparkSession, folder: str, kind: str = "issues") -> DataFrame:
    """Reconciled global titles of one issue kind."""
    return G.filter_gt_issues(_reconcile(spark, folder), kind)


def reserve_codes(spark: SparkSession, lists: DataFrame, requests: DataFrame, root: str) -> DataFrame:
    """Grant reservations: write the rewritten lists and the log with the granted rows as new versions; return the log."""
    granted = spark.read.parquet(storage.write_version(G.reservation_log(lists, requests), f"{root}/granted"))
    log = granted
    if storage.has_version(spark, f"{root}/reservation_log"):
        log = spark.read.parquet(storage.current_version(spark, f"{root}/reservation_log")).unionByName(granted)
    storage.write_version(G.reserved_lists(lists, granted), f"{root}/audit_lists")
    return spark.read.parquet(storage.write_version(log, f"{root}/reservation_log"))


def release_codes(spark: SparkSession, requests: DataFrame, root: str) -> DataFrame:
    """Apply undo requests to the current lists; write the restored lists and the remaining log as new versions."""
    lists = spark.read.parquet(storage.current_version(spark, f"{root}/audit_lists"))
    log = spark.read.parquet(storage.current_version(spark, f"{root}/reservation_log"))
    restored, remaining = G.undo_reservations(lists, log, requests)
    storage.write_version(restored, f"{root}/audit_lists")
    storage.write_version(remaining, f"{root}/reservation_log")
    return spark.read.parquet(storage.current_version(spark, f"{root}/audit_lists"))


def apply_reservations(spark: SparkSession, folder: str) -> DataFrame:
    """Grant reservation requests on free codes; return the reservation log."""
    root = new_run_folder(spark, "reservations")
    return reserve_codes(spark, _lists(spark, folder), read_table(spark, folder, "reservation_requests"), root)


def undo_reservations(spark: SparkSession, folder: str) -> DataFrame:
    """Grant, then undo reservations; return the audit lists afterwards."""
    root = new_run_folder(spark, "reservations")
    requests = read_table(spark, folder, "reservation_requests")
    reserve_codes(spark, _lists(spark, folder), requests, root)
    return release_codes(spark, requests, root)


def assemble_audit_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The side-by-side audit sheet rebuilt from its lists, with status classes, also stored as CSV."""
    return storage.save_result(G.assemble_audit_grid(_lists(spark, folder)), new_run_folder(spark, "audit_sheet"), ["row"])


def publish_sources(spark: SparkSession, lists: DataFrame, lines: DataFrame, root: str, user: str) -> DataFrame:
    """Replace the three parsed sources stored under `root`, and return who stored what: one metadata row per source.

    audit, mml and printout keep file name and line number, so global titles can be reconciled from the stored tables.
    """
    publish(D.printout_entries(lines), f"{root}/printout_entries")
    parsed = {
        "audit": (lists, None), "mml": (D.resolve_mml_gt_rows(lines), F.col("file_name")),
        "printout": (D.resolve_entries(spark.read.parquet(f"{root}/printout_entries")), F.col("file_name")),
    }
    for name, (df, _) in parsed.items():
        publish(df, f"{root}/{name}")
    publish(G.source_metadata({n: (spark.read.parquet(f"{root}/{n}"), c) for n, (_, c) in parsed.items()}, user), f"{root}/metadata")
    return spark.read.parquet(f"{root}/metadata")


def publish_audit_source(spark: SparkSession, folder: str, user: str = "auditor") -> DataFrame:
    """Store the three parsed sources of a data folder and return their metadata rows."""
    return publish_sources(spark, _lists(spark, folder), _dumps(spark, folder), new_run_folder(spark, "signalling_sources"), user)


def signalling_audit_run(spark: SparkSession, folder: str, user: str = "auditor") -> DataFrame:
    """Parse and publish the sources, then reconcile global titles from the published tables."""
    root = new_run_folder(spark, "signalling_audit")
    publish_sources(spark, _lists(spark, folder), _dumps(spark, folder), root, user)
    recon = G.reconcile_gt(*(spark.read.parquet(f"{root}/{name}") for name in ("audit", "mml", "printout")))
    publish(recon, f"{root}/reconciliation")
    return spark.read.parquet(f"{root}/reconciliation").orderBy("gt")


def extract_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Call-routing prefix table from the MML dumps."""
    return D.extract_routes(_dumps(spark, folder))


def route_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Route entries and distinct route names."""
    return G.route_summary(D.extract_routes(_dumps(spark, folder)))
