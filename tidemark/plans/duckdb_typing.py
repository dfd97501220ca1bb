"""DuckDB spellings of the loader's typing, keys and fingerprints.

Used to state reference SQL for reports (tests run it on DuckDB over the same
tables and compare with the Spark jobs). The key hash expands ASCII text to
UTF-16LE by inserting a zero byte after each byte; identifiers are ASCII.
"""

from __future__ import annotations

# Business columns of a claim, in table order.
BUSINESS = [
    "ClaimID",
    "MemberID",
    "ProviderID",
    "ServiceFromDate",
    "ServiceToDate",
    "PaidAmount",
    "BilledAmount",
    "ClaimStatus",
    "AdjudicationDate",
]
DATES = ["ServiceFromDate", "ServiceToDate", "AdjudicationDate"]
AMOUNTS = ["PaidAmount", "BilledAmount"]


def typed_date(c: str) -> str:
    t = f"trim({c})"
    return (
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime({t}, '%Y-%m-%d')::DATE "
        f"WHEN regexp_matches({t}, '^[0-9]{{8}}$') THEN try_strptime({t}, '%Y%m%d')::DATE "
        f"WHEN regexp_matches({t}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') THEN try_strptime({t}, '%m/%d/%Y')::DATE "
        f"WHEN regexp_matches({t}, '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}$') THEN try_strptime({t}, '%Y/%m/%d')::DATE "
        f"WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S')::DATE END"
    )


def typed_amount(c: str) -> str:
    t = f"trim({c})"
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') "
        f"THEN TRY_CAST({t} AS DECIMAL(18,2)) END"
    )


def typed(c: str) -> str:
    if c in DATES:
        return typed_date(c)
    if c in AMOUNTS:
        return typed_amount(c)
    return c


def business_key(text: str) -> str:
    return f"unhex(sha256(unhex(regexp_replace(hex({text}), '(..)', '\\100', 'g'))))"


def fingerprint(prefix: str = "", system: str = "SourceSystem") -> str:
    parts = []
    for c in BUSINESS:
        col = f"{prefix}{c}"
        if c in AMOUNTS:
            parts.append(f"CAST({col} AS VARCHAR)")
        elif c in DATES:
            parts.append(f"strftime({col}, '%Y-%m-%d')")
        else:
            parts.append(col)
    return f"unhex(md5(concat_ws('~', {', '.join(parts)}, {system})))"


def null_safe_fingerprint(prefix: str = "", system: str = "SourceSystem") -> str:
    """MD5 of ``N`` per NULL, else ``V<length>:<text>`` per value, concatenated."""
    parts = []
    for c in BUSINESS + [None]:
        col = system if c is None else f"{prefix}{c}"
        if c in AMOUNTS:
            text = f"CAST({col} AS VARCHAR)"
        elif c in DATES:
            text = f"strftime({col}, '%Y-%m-%d')"
        else:
            text = col
        parts.append(f"CASE WHEN {text} IS NULL THEN 'N' ELSE 'V' || length({text})::VARCHAR || ':' || {text} END")
    return f"unhex(md5({' || '.join(parts)}))"


TYPED_FEED = (
    "SELECT file_id, LoadDate, "
    + ", ".join(f"{typed(c)} AS {c}" for c in BUSINESS)
    + ", 'CSV-IMPORT' AS SourceSystem, "
    + business_key("'CSV-IMPORT~' || ClaimID")
    + " AS AlternateKey FROM claim_feed WHERE ClaimID IS NOT NULL"
)

WIDTH_OVER = " + ".join(
    [f"(CASE WHEN length({c}) > 20 THEN 1 ELSE 0 END)" for c in BUSINESS]
    + ["(CASE WHEN length(SourceSystem) > 50 THEN 1 ELSE 0 END)"]
)

EXTRACTABLE_FILES = f"""
SELECT f.file_id FROM feed_files f
WHERE f.byte_size IS NOT NULL
  AND f.file_id NOT IN (SELECT file_id FROM claim_feed GROUP BY file_id HAVING sum({WIDTH_OVER}) > 0)
  AND f.file_id NOT IN (
    SELECT file_id FROM (SELECT DISTINCT * EXCLUDE (LoadDate) FROM ({TYPED_FEED}))
    GROUP BY file_id, ClaimID HAVING count(*) > 1)
"""
