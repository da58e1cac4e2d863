"""Validate the quote archive against its log before it is needed to rebuild the price store."""

from pyspark.sql import DataFrame

from tickerloom.operators.joins import skew_lookup_join
from tickerloom.operators.quote_loads import get_latest_responses
from tickerloom.sources.quote_snapshots import check_responses, with_record_count

IS_DAMAGED = "outcome in ('lost', 'altered')"

_SNAPSHOT_KEY = ["board", "trade_date", "response_id"]


def audit_archive(snapshots: DataFrame, log: DataFrame) -> DataFrame:
    """Return each logged or archived snapshot with the size and checksum of its archived body.

    `outcome` is 'intact', 'lost' if the archive has no body for it, 'altered' if the body differs
    from the logged one, or 'unlogged' if a run stopped before writing its log. Sizes and checksums
    are computed during the scan, so bodies are never shuffled.
    """
    archived = with_record_count(snapshots.filter("body is not null")).selectExpr(
        *_SNAPSHOT_KEY,
        "n_records",
        "bigint(octet_length(body)) as n_bytes",
        "sha2(body, 256) as body_sha256",
    )
    logged = get_latest_responses(log).selectExpr(
        *_SNAPSHOT_KEY, "struct(n_records, body_sha256) as logged"
    )
    # Older logs have no checksums, so only their record counts can be verified.
    outcome_sql = """case when logged is null then 'unlogged'
                      when n_bytes is null then 'lost'
                      when n_records is distinct from logged.n_records
                           or body_sha256 <> logged.body_sha256 then 'altered'
                      else 'intact' end as outcome"""
    return archived.join(logged, _SNAPSHOT_KEY, "full").selectExpr(
        *archived.columns, outcome_sql
    )


def find_original_responses(
    audit: DataFrame, log: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the original response for each damaged snapshot in `audit`, if still in `responses`.

    A response must match the log. Only responses for damaged snapshots are parsed.
    """
    damaged = audit.filter(IS_DAMAGED).select(*_SNAPSHOT_KEY)
    logged = get_latest_responses(log.join(damaged, _SNAPSHOT_KEY, "left_semi")).drop(
        "fetched_at"
    )
    ids = damaged.select("response_id").distinct()
    candidates = check_responses(
        skew_lookup_join(responses, ids, ["response_id"], "left_semi")
    )
    matched = skew_lookup_join(
        candidates.filter("reason is null"),
        logged,
        [*_SNAPSHOT_KEY, "n_records"],
        "inner",
    )
    return get_latest_responses(
        matched.filter("body_sha256 is null or body_sha256 = sha2(body, 256)")
    )


def mark_restored(audit: DataFrame, restored: DataFrame) -> DataFrame:
    """Return each snapshot's audit `outcome`, set to 'restored' for those in `restored`."""
    restored_flags = restored.selectExpr(*_SNAPSHOT_KEY, "'restored' as mark")
    return audit.join(restored_flags, _SNAPSHOT_KEY, "left").selectExpr(
        *_SNAPSHOT_KEY, "coalesce(mark, outcome) as outcome"
    )
