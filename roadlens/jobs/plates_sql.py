"""Reference SQL (DuckDB dialect) for the plate jobs.

DuckDB upper-cases 'ß' to 'ẞ' where Spark (and Python) give 'SS', so the
reference spells that one mapping out before upper-casing."""

NORMALIZED_TEXT = """
regexp_replace(upper(replace(coalesce({col}, ''), 'ß', 'SS')), '[^A-Z0-9]', '', 'g')
"""


def normalized_plate_sql(col: str) -> str:
    """The plate normalisation as a DuckDB expression over ``col``."""
    kept = NORMALIZED_TEXT.format(col=col).strip()
    digits = f"length(regexp_replace({kept}, '[^0-9]', '', 'g'))"
    return (
        f"CASE WHEN 2 * {digits} > length({kept}) "
        f"THEN translate({kept}, 'OIL', '011') ELSE {kept} END"
    )


NORMALIZE_PLATE_SQL = f"""
SELECT evidence_id, pos, text, {normalized_plate_sql('text')} AS plate FROM plate_reads
"""

BEST_PLATE_SQL = f"""
SELECT evidence_id, {normalized_plate_sql('text')} AS plate_text, prob FROM (
  SELECT *, row_number() OVER (PARTITION BY evidence_id ORDER BY prob DESC, pos) AS rn
  FROM plate_reads) WHERE rn = 1
"""

ATTACH_PLATES_SQL = f"""
SELECT e.id, e.camera_id, e.timestamp, coalesce(b.plate_text, '') AS plate_text,
  b.prob AS plate_prob
FROM evidence_store e LEFT JOIN ({BEST_PLATE_SQL}) b ON e.id = b.evidence_id
"""
