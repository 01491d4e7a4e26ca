"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant computes one job's output over the five listing tables
registered as views under their own names; the tests run it next to the Spark
job and compare the two as multisets.  The name rules are restated in SQL:

* the split pattern is the same regular expression;
* the product value reads any script's decimal digits by translating every
  Unicode Nd character to its ASCII digit (mapping built from ``unicodedata``);
* the clean-up rule uses the whitespace and digit classes of
  :mod:`tidemark.functions.names`, rendered for RE2.

Jobs whose result is a replay of many listings in arrival order (the streams
and their reports) are checked against a step-by-step replay in the tests
instead, because SQL has no ordered fold.
"""

from __future__ import annotations

import sys
import unicodedata

from tidemark.functions import names

MAX_ID = names.MAX_PRODUCT_ID


def _nd_translation() -> tuple[str, str]:
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


ND_DIGITS, ASCII_DIGITS = _nd_translation()
SPLIT = names.SPLIT_PATTERN
WS = names.whitespace_class()
DIGITS = names.digit_class()

# Distinct entries of complete listings, regular files split, acceptance and typed records.
LISTING_CTES = f"""
m AS (SELECT DISTINCT snapshot_id, root, run_ts, arrived_at FROM snapshot_markers),
e AS (SELECT DISTINCT snapshot_id, root, name, is_file, kind, mtime FROM dir_entries
      WHERE snapshot_id IN (SELECT snapshot_id FROM m)),
f AS (SELECT snapshot_id, root, name, mtime,
        CASE WHEN regexp_matches(name, '{SPLIT}') THEN regexp_extract(name, '{SPLIT}', 1)
             ELSE name END AS stem,
        nullif(regexp_extract(name, '{SPLIT}', 2), '') AS ext
      FROM e WHERE is_file),
a AS (SELECT *, regexp_full_match(stem, '\\p{{Nd}}+') AS nd,
        CASE WHEN regexp_full_match(stem, '\\p{{Nd}}+')
             THEN TRY_CAST(translate(stem, '{ND_DIGITS}', '{ASCII_DIGITS}') AS HUGEINT) END AS v
      FROM f),
a2 AS (SELECT *, CASE WHEN NOT nd THEN 'non_numeric'
                      WHEN v IS NULL OR v > {MAX_ID} THEN 'key_overflow' END AS reason FROM a),
acc AS (SELECT snapshot_id, root, name, stem, CAST(v AS BIGINT) AS product_id, lower(ext) AS ext,
          mtime AS updated_at FROM a2 WHERE reason IS NULL),
failed AS (SELECT DISTINCT snapshot_id FROM dir_entries WHERE is_file AND mtime IS NULL)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in (LISTING_CTES, *ctes) if c.strip())


REGULAR_FILES_SQL = _with() + "\nSELECT snapshot_id, root, name, mtime FROM e WHERE is_file"

SPLIT_NAMES_SQL = _with() + "\nSELECT snapshot_id, root, name, stem, ext FROM f"

NUMERIC_FILES_SQL = _with() + "\nSELECT snapshot_id, root, name FROM acc"

TYPED_RECORDS_SQL = _with() + \
    "\nSELECT snapshot_id, root, name, product_id, ext, updated_at FROM acc"

REJECTED_FILES_SQL = _with() + \
    "\nSELECT snapshot_id, root, name, reason FROM a2 WHERE reason IS NOT NULL"

PURGE_CANDIDATES_SQL = _with() + f"""
SELECT snapshot_id, root, name FROM f
WHERE NOT regexp_full_match(regexp_replace(stem, '\\A{WS}+|{WS}+\\z', '', 'g'), '{DIGITS}+')"""

LATEST_PER_KEY_SQL = _with() + """
SELECT snapshot_id, root, product_id, name, ext, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id, product_id
                               ORDER BY updated_at DESC NULLS LAST, name) AS rn FROM acc)
WHERE rn = 1"""

MULTI_FILE_PRODUCTS_SQL = _with() + """
SELECT snapshot_id, any_value(root) AS root, product_id, count(*) AS files,
       count(DISTINCT ext) AS extensions,
       arg_min(name, (CASE WHEN updated_at IS NULL THEN 1 ELSE 0 END,
                      -epoch_us(updated_at), name)) AS chosen_name
FROM acc GROUP BY snapshot_id, product_id HAVING count(*) >= 2"""

LEADING_ZERO_ALIASES_SQL = _with() + """
SELECT snapshot_id, root, name, product_id FROM acc WHERE stem <> CAST(product_id AS VARCHAR)"""

UNICODE_DIGIT_NAMES_SQL = _with() + """
SELECT snapshot_id, root, name, product_id FROM acc WHERE regexp_matches(stem, '[^0-9]')"""

REJECT_REASON_SUMMARY_SQL = _with() + """
SELECT snapshot_id, root, reason, count(*) AS files FROM a2 WHERE reason IS NOT NULL
GROUP BY snapshot_id, root, reason"""

RUN_COUNTS_SQL = _with() + """
SELECT i.snapshot_id, i.root,
  coalesce(c.entries, 0) AS entries, coalesce(c.regular_files, 0) AS regular_files,
  coalesce(c.accepted_files, 0) AS accepted_files,
  coalesce(c.regular_files, 0) - coalesce(c.accepted_files, 0) AS rejected_files,
  coalesce(c.products, 0) AS products
FROM (SELECT DISTINCT snapshot_id, root FROM m) i LEFT JOIN (
  SELECT e.snapshot_id, count(*) AS entries, count(*) FILTER (WHERE e.is_file) AS regular_files,
         count(acc.name) AS accepted_files, count(DISTINCT acc.product_id) AS products
  FROM e LEFT JOIN acc ON acc.snapshot_id = e.snapshot_id AND acc.name = e.name
  GROUP BY e.snapshot_id) c ON c.snapshot_id = i.snapshot_id"""

FUTURE_MTIME_FILES_SQL = _with() + """
SELECT e.snapshot_id, e.root, e.name, e.mtime, r.run_ts,
       (epoch_us(e.mtime) - epoch_us(r.run_ts)) / 1e6 AS ahead_seconds
FROM e JOIN (SELECT DISTINCT snapshot_id, run_ts FROM m) r USING (snapshot_id)
WHERE e.is_file AND e.mtime IS NOT NULL AND e.mtime > r.run_ts"""

FAILED_LISTINGS_SQL = _with() + """
SELECT r.snapshot_id, r.root, r.run_ts, v.vanished_files
FROM (SELECT DISTINCT snapshot_id, root, run_ts FROM m) r
JOIN (SELECT snapshot_id, count(DISTINCT name) AS vanished_files FROM dir_entries
      WHERE is_file AND mtime IS NULL GROUP BY snapshot_id) v USING (snapshot_id)"""

ORPHAN_LISTINGS_SQL = """
SELECT snapshot_id, any_value(root) AS root, count(*) AS entries
FROM (SELECT DISTINCT * FROM dir_entries
      WHERE snapshot_id NOT IN (SELECT snapshot_id FROM snapshot_markers))
GROUP BY snapshot_id"""

PRODUCT_PRESENCE_SPAN_SQL = _with() + """
SELECT acc.root, acc.product_id, min(r.run_ts) AS first_seen, max(r.run_ts) AS last_seen,
       count(DISTINCT acc.snapshot_id) AS listings
FROM acc JOIN (SELECT DISTINCT snapshot_id, run_ts FROM m) r USING (snapshot_id)
WHERE acc.snapshot_id NOT IN (SELECT snapshot_id FROM failed)
GROUP BY acc.root, acc.product_id"""

MARKER_REPLAYS_SQL = """
WITH m AS (SELECT DISTINCT snapshot_id, root, run_ts, arrived_at FROM snapshot_markers),
q AS (SELECT *, max(snapshot_id) OVER (PARTITION BY root ORDER BY arrived_at, snapshot_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
             row_number() OVER (PARTITION BY root, snapshot_id ORDER BY arrived_at) AS copy_no
      FROM m)
SELECT snapshot_id, arrived_at, root, CASE WHEN copy_no > 1 THEN 'repeat' ELSE 'stale' END AS reason
FROM q WHERE prev_max IS NOT NULL AND snapshot_id <= prev_max"""

SNAPSHOT_GAPS_SQL = """
WITH r AS (SELECT DISTINCT snapshot_id, root, run_ts FROM snapshot_markers),
g AS (SELECT snapshot_id, root, lag(snapshot_id) OVER w AS previous_snapshot_id,
             (epoch_us(run_ts) - epoch_us(lag(run_ts) OVER w)) / 1e6 AS gap_seconds
      FROM r WINDOW w AS (PARTITION BY root ORDER BY snapshot_id))
SELECT * FROM g WHERE previous_snapshot_id IS NOT NULL"""

LOCAL_RUNS_CTE = """
WITH r AS (SELECT DISTINCT snapshot_id, root, run_ts,
             (run_ts AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS local_ts
           FROM snapshot_markers)"""

RUNS_IN_WINDOW_PER_DAY_SQL = LOCAL_RUNS_CTE + """
SELECT root, CAST(local_ts AS DATE) AS local_date,
       count(*) FILTER (WHERE hour(local_ts) >= 7 AND hour(local_ts) < 19) AS runs_in_window,
       count(*) FILTER (WHERE NOT (hour(local_ts) >= 7 AND hour(local_ts) < 19)) AS runs_outside
FROM r GROUP BY root, CAST(local_ts AS DATE)"""

OPERATING_WINDOW_SQL = LOCAL_RUNS_CTE + """,
w AS (SELECT DISTINCT snapshot_id, run_ts, local_ts,
        hour(local_ts) >= 7 AND hour(local_ts) < 19 AS in_window,
        CASE WHEN hour(local_ts) < 7 THEN CAST(CAST(local_ts AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR
             WHEN hour(local_ts) >= 19
               THEN CAST(CAST(local_ts AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 7 HOUR
             ELSE local_ts END AS next_open FROM r)
SELECT snapshot_id, run_ts, local_ts, in_window, next_open,
       (epoch_us(next_open) - epoch_us(local_ts)) / 1e6 AS wait_seconds FROM w"""

# --- mirror sources -------------------------------------------------------------------------

SNAPSHOT_CTE = """
ranked AS (SELECT *, row_number() OVER (PARTITION BY snapshot_id, product_id
                                         ORDER BY updated_at DESC NULLS LAST, name) AS rn
           FROM acc WHERE snapshot_id IN (SELECT snapshot_id FROM chosen)),
snap AS (SELECT root, product_id, ext, updated_at FROM ranked WHERE rn = 1
         AND snapshot_id NOT IN (SELECT snapshot_id FROM failed))"""

FIRST_SOURCE = ("""
chosen AS (SELECT root, min(snapshot_id) AS snapshot_id FROM m
           WHERE root IN (SELECT root FROM share_roots WHERE sync_mode = 'mirror')
             AND snapshot_id NOT IN (SELECT snapshot_id FROM failed) GROUP BY root)""",
                SNAPSHOT_CTE, "scope AS (SELECT root FROM chosen)")

LATEST_SOURCE = ("""
chosen AS (SELECT root, max(snapshot_id) AS snapshot_id FROM m
           WHERE root IN (SELECT root FROM share_roots WHERE sync_mode = 'mirror') GROUP BY root)""",
                 SNAPSHOT_CTE, "scope AS (SELECT DISTINCT root FROM snap)")


def _changed(t: str = "t", s: str = "s", null_safe: bool = False) -> str:
    if null_safe:
        return (f"({t}.ext IS DISTINCT FROM {s}.ext OR "
                f"{t}.updated_at IS DISTINCT FROM {s}.updated_at)")
    return (f"(coalesce({t}.ext <> {s}.ext, false) OR "
            f"coalesce({t}.updated_at <> {s}.updated_at, false))")


def _sync(source: tuple[str, ...], null_safe: bool = False, snap_expr: str = "snap") -> str:
    ch = _changed(null_safe=null_safe)
    return _with(*source) + f"""
SELECT t.root, t.product_id,
  CASE WHEN s.product_id IS NOT NULL AND {ch} THEN s.ext ELSE t.ext END AS ext,
  CASE WHEN s.product_id IS NOT NULL AND {ch} THEN s.updated_at ELSE t.updated_at END AS updated_at
FROM image_catalog t LEFT JOIN {snap_expr} s ON s.root = t.root AND s.product_id = t.product_id
WHERE t.root NOT IN (SELECT root FROM scope) OR s.product_id IS NOT NULL
UNION ALL
SELECT s.root, s.product_id, s.ext, s.updated_at FROM {snap_expr} s
WHERE NOT EXISTS (SELECT 1 FROM image_catalog t
                  WHERE t.root = s.root AND t.product_id = s.product_id)"""


CHANGED_ROWS_SQL = _with(*FIRST_SOURCE) + f"""
SELECT t.root, t.product_id, t.ext AS old_ext, t.updated_at AS old_updated_at,
       s.ext AS new_ext, s.updated_at AS new_updated_at
FROM image_catalog t JOIN snap s ON s.root = t.root AND s.product_id = t.product_id
WHERE {_changed()}"""

NEW_ROWS_SQL = _with(*FIRST_SOURCE) + """
SELECT s.root, s.product_id, s.ext, s.updated_at FROM snap s
WHERE NOT EXISTS (SELECT 1 FROM image_catalog t
                  WHERE t.root = s.root AND t.product_id = s.product_id)"""

MERGE_UPSERT_SQL = _with(*FIRST_SOURCE) + f"""
SELECT t.root, t.product_id,
  CASE WHEN s.product_id IS NOT NULL AND {_changed()} THEN s.ext ELSE t.ext END AS ext,
  CASE WHEN s.product_id IS NOT NULL AND {_changed()} THEN s.updated_at ELSE t.updated_at END
    AS updated_at
FROM image_catalog t LEFT JOIN snap s ON s.root = t.root AND s.product_id = t.product_id
UNION ALL
SELECT s.root, s.product_id, s.ext, s.updated_at FROM snap s
WHERE NOT EXISTS (SELECT 1 FROM image_catalog t
                  WHERE t.root = s.root AND t.product_id = s.product_id)"""

DELETE_MISSING_SQL = _with(*FIRST_SOURCE) + """
SELECT t.* FROM image_catalog t
WHERE t.root NOT IN (SELECT root FROM scope)
   OR EXISTS (SELECT 1 FROM snap s WHERE s.root = t.root AND s.product_id = t.product_id)"""

MIRROR_SYNC_SQL = _sync(FIRST_SOURCE)
MIRROR_SYNC_NULL_SAFE_SQL = _sync(FIRST_SOURCE, null_safe=True)
MIRROR_SYNC_LATEST_SQL = _sync(LATEST_SOURCE)

MIRROR_SYNC_WHOLE_SECONDS_SQL = _sync(
    (*LATEST_SOURCE, "snap_s AS (SELECT root, product_id, ext, "
                     "date_trunc('second', updated_at) AS updated_at FROM snap)"),
    snap_expr="snap_s")

WRITE_STAGING_SQL = _with(*LATEST_SOURCE) + "\nSELECT root, product_id, ext, updated_at FROM snap"

MIRROR_CHANGE_PLAN_SQL = _with(*LATEST_SOURCE) + f"""
SELECT t.root, t.product_id,
  CASE WHEN s.product_id IS NOT NULL AND {_changed()} THEN s.ext ELSE t.ext END AS ext,
  CASE WHEN s.product_id IS NOT NULL AND {_changed()} THEN s.updated_at ELSE t.updated_at END
    AS updated_at,
  CASE WHEN s.product_id IS NULL THEN 'delete' WHEN {_changed()} THEN 'update'
       ELSE 'unchanged' END AS action
FROM image_catalog t LEFT JOIN snap s ON s.root = t.root AND s.product_id = t.product_id
WHERE t.root IN (SELECT root FROM scope)
UNION ALL
SELECT s.root, s.product_id, s.ext, s.updated_at, 'insert' FROM snap s
WHERE NOT EXISTS (SELECT 1 FROM image_catalog t
                  WHERE t.root = s.root AND t.product_id = s.product_id)"""

MATCHED_LATEST = """
matched AS (SELECT t.root, t.product_id, t.ext AS catalog_ext, t.updated_at AS catalog_updated_at,
                   s.ext AS snapshot_ext, s.updated_at AS snapshot_updated_at
            FROM image_catalog t JOIN snap s ON s.root = t.root AND s.product_id = t.product_id)"""

NULL_HIDDEN_CHANGES_SQL = _with(*LATEST_SOURCE, MATCHED_LATEST) + """
SELECT * FROM matched
WHERE NOT (coalesce(catalog_ext <> snapshot_ext, false)
           OR coalesce(catalog_updated_at <> snapshot_updated_at, false))
  AND (catalog_ext IS DISTINCT FROM snapshot_ext
       OR catalog_updated_at IS DISTINCT FROM snapshot_updated_at)"""

SECOND_PRECISION_DRIFT_SQL = _with(*LATEST_SOURCE, MATCHED_LATEST) + """
SELECT root, product_id, catalog_updated_at, snapshot_updated_at FROM matched
WHERE NOT coalesce(catalog_ext <> snapshot_ext, false)
  AND catalog_updated_at <> snapshot_updated_at
  AND date_trunc('second', catalog_updated_at) = date_trunc('second', snapshot_updated_at)"""

PRODUCT_COVERAGE_ACROSS_ROOTS_SQL = f"""
SELECT product_id, count(DISTINCT root) AS roots FROM ({MIRROR_SYNC_LATEST_SQL})
WHERE product_id IS NOT NULL GROUP BY product_id"""

EXTENSION_MIX_SQL = _with(*LATEST_SOURCE) + """
SELECT root, ext, count(*) AS products FROM snap GROUP BY root, ext"""

STALE_IMAGES_SQL = _with(*LATEST_SOURCE) + """
SELECT s.root, s.product_id, s.updated_at,
       CAST(floor((epoch_us(c.run_ts) - epoch_us(s.updated_at)) / 86400000000.0) AS BIGINT)
         AS age_days
FROM snap s JOIN chosen ch ON ch.root = s.root
JOIN (SELECT DISTINCT snapshot_id, run_ts FROM m) c ON c.snapshot_id = ch.snapshot_id
WHERE s.updated_at < c.run_ts - INTERVAL 365 DAY"""

GUARD_NON_EMPTY_SQL = _with() + """
SELECT i.snapshot_id, i.root,
       CASE WHEN NOT EXISTS (SELECT 1 FROM dir_entries d WHERE d.snapshot_id = i.snapshot_id)
            THEN 'no_entries' ELSE 'no_accepted' END AS reason
FROM (SELECT DISTINCT snapshot_id, root FROM m
      WHERE root IN (SELECT root FROM share_roots WHERE sync_mode = 'mirror')) i
WHERE NOT EXISTS (SELECT 1 FROM acc WHERE acc.snapshot_id = i.snapshot_id)"""

# --- touch ----------------------------------------------------------------------------------


def _touch_batch(which: str) -> str:
    return f"""
chosen AS (SELECT root, {which}(snapshot_id) AS snapshot_id FROM m
           WHERE root IN (SELECT root FROM share_roots WHERE sync_mode = 'touch') GROUP BY root),
batch AS (SELECT f.root, f.name, f.stem, f.ext, r.run_ts FROM f
          JOIN chosen c ON c.snapshot_id = f.snapshot_id
          JOIN (SELECT DISTINCT snapshot_id, run_ts FROM m) r ON r.snapshot_id = f.snapshot_id)"""


def _touch_upsert(which: str, null_safe: bool = False) -> str:
    eq = "IS NOT DISTINCT FROM" if null_safe else "="
    nulls = "" if null_safe else """
UNION ALL SELECT root, stem, ext, run_ts FROM batch WHERE ext IS NULL"""
    pairs = "batch" if null_safe else "(SELECT * FROM batch WHERE ext IS NOT NULL)"
    return _with(_touch_batch(which)) + f"""
SELECT t.root, t.stem, t.ext,
  coalesce((SELECT max(b.run_ts) FROM batch b WHERE b.root = t.root AND b.stem = t.stem
            AND b.ext {eq} t.ext), t.updated_at) AS updated_at
FROM touch_catalog t
UNION ALL
SELECT DISTINCT b.root, b.stem, b.ext, b.run_ts FROM {pairs} b
WHERE NOT EXISTS (SELECT 1 FROM touch_catalog t WHERE t.root = b.root AND t.stem = b.stem
                  AND t.ext {eq} b.ext){nulls}"""


TOUCH_MATCHING_SQL = _with(_touch_batch("min")) + """
SELECT t.root, t.stem, t.ext,
  coalesce((SELECT max(b.run_ts) FROM batch b WHERE b.root = t.root AND b.stem = t.stem
            AND b.ext = t.ext), t.updated_at) AS updated_at
FROM touch_catalog t"""

INSERT_ABSENT_SQL = _with(_touch_batch("min")) + """
SELECT DISTINCT b.root, b.stem, b.ext, b.run_ts AS updated_at FROM batch b
WHERE b.ext IS NOT NULL AND NOT EXISTS (SELECT 1 FROM touch_catalog t WHERE t.root = b.root
                                        AND t.stem = b.stem AND t.ext = b.ext)
UNION ALL SELECT root, stem, ext, run_ts FROM batch WHERE ext IS NULL"""

TOUCH_UPSERT_SQL = _touch_upsert("min")
TOUCH_UPSERT_NULL_SAFE_SQL = _touch_upsert("min", null_safe=True)
TOUCH_SYNC_LATEST_SQL = _touch_upsert("max")

TOUCH_CASE_VARIANTS_SQL = """
SELECT root, stem, lower(ext) AS lower_ext, count(DISTINCT ext) AS variants, count(*) AS rows
FROM touch_catalog WHERE ext IS NOT NULL GROUP BY root, stem, lower(ext)
HAVING count(DISTINCT ext) >= 2"""

TOUCH_NULL_EXT_REPEATS_SQL = """
SELECT root, stem, count(*) AS rows, min(updated_at) AS first_seen, max(updated_at) AS last_seen
FROM touch_catalog WHERE ext IS NULL GROUP BY root, stem HAVING count(*) >= 2"""

# --- catalog, clean-up, inventory ------------------------------------------------------------

READ_CATALOG_SQL = "SELECT root, product_id, ext, updated_at FROM image_catalog"

CATALOG_KEY_AUDIT_SQL = """
SELECT root, count(*) AS rows, count(*) FILTER (WHERE product_id IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT product_id FROM image_catalog c2
     WHERE c2.root = c.root AND product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1))
    AS duplicated_keys,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_id, ext, updated_at
                                    FROM image_catalog c3 WHERE c3.root = c.root)) AS repeated_rows
FROM image_catalog c GROUP BY root"""

PURGE_LATEST = """
latest AS (SELECT root, max(snapshot_id) AS snapshot_id FROM m GROUP BY root),
cand AS (SELECT f.root, f.snapshot_id, f.name FROM f JOIN latest USING (root, snapshot_id)
         WHERE NOT regexp_full_match(regexp_replace(stem, '\\A{ws}+|{ws}+\\z', '', 'g'),
                                     '{digits}+'))""".format(ws=WS, digits=DIGITS)

PURGE_REPORT_SQL = _with(PURGE_LATEST) + \
    "\nSELECT root, snapshot_id, name, 'would_delete' AS status FROM cand"

PURGE_SUMMARY_SQL = _with(PURGE_LATEST) + """
SELECT l.root, l.snapshot_id, count(c.name) AS candidates, 'dry_run' AS mode
FROM latest l LEFT JOIN cand c USING (root) GROUP BY l.root, l.snapshot_id"""

TOP_REJECT_ROOTS_SQL = _with("""
latest AS (SELECT root, max(snapshot_id) AS snapshot_id FROM m GROUP BY root)""") + """
SELECT root, rejected, CAST(row_number() OVER (ORDER BY rejected DESC, root) AS INTEGER) AS rank
FROM (SELECT l.root, count(a2.name) AS rejected FROM latest l
      LEFT JOIN a2 ON a2.snapshot_id = l.snapshot_id AND a2.reason IS NOT NULL
      GROUP BY l.root)
QUALIFY rank <= 10"""

ROOT_INVENTORY_SUMMARY_SQL = _with("""
per AS (SELECT i.snapshot_id, i.root,
          i.snapshot_id IN (SELECT snapshot_id FROM failed) AS is_failed,
          (SELECT count(*) FROM acc WHERE acc.snapshot_id = i.snapshot_id) AS accepted,
          (SELECT count(DISTINCT product_id) FROM acc WHERE acc.snapshot_id = i.snapshot_id)
            AS products,
          (SELECT count(*) FROM a2 WHERE a2.snapshot_id = i.snapshot_id
             AND a2.reason IS NOT NULL) AS rejected
        FROM (SELECT DISTINCT snapshot_id, root FROM m) i)""") + """
SELECT r.root, r.sync_mode, count(p.snapshot_id) AS listings,
  count(*) FILTER (WHERE p.is_failed) AS failed,
  count(*) FILTER (WHERE p.snapshot_id IS NOT NULL AND p.accepted = 0) AS empty,
  max(p.snapshot_id) AS latest_snapshot_id,
  coalesce(arg_max(p.products, p.snapshot_id), 0) AS latest_products,
  coalesce(arg_max(p.rejected, p.snapshot_id), 0) AS latest_rejected
FROM share_roots r LEFT JOIN per p USING (root) GROUP BY r.root, r.sync_mode"""

LISTING_INGEST_SQL = """
SELECT DISTINCT d.snapshot_id, d.root, d.name, d.is_file, d.kind, d.mtime, m.run_ts
FROM dir_entries d JOIN (SELECT DISTINCT snapshot_id, run_ts FROM snapshot_markers) m
  USING (snapshot_id)
WHERE d.snapshot_id NOT IN (SELECT snapshot_id FROM dir_entries WHERE is_file AND mtime IS NULL)"""

QUERIES: dict[str, str] = {
    "regular_files": REGULAR_FILES_SQL,
    "split_names": SPLIT_NAMES_SQL,
    "numeric_files": NUMERIC_FILES_SQL,
    "typed_records": TYPED_RECORDS_SQL,
    "rejected_files": REJECTED_FILES_SQL,
    "purge_candidates": PURGE_CANDIDATES_SQL,
    "latest_per_key": LATEST_PER_KEY_SQL,
    "multi_file_products": MULTI_FILE_PRODUCTS_SQL,
    "leading_zero_aliases": LEADING_ZERO_ALIASES_SQL,
    "unicode_digit_names": UNICODE_DIGIT_NAMES_SQL,
    "reject_reason_summary": REJECT_REASON_SUMMARY_SQL,
    "run_counts": RUN_COUNTS_SQL,
    "future_mtime_files": FUTURE_MTIME_FILES_SQL,
    "failed_listings": FAILED_LISTINGS_SQL,
    "orphan_listings": ORPHAN_LISTINGS_SQL,
    "product_presence_span": PRODUCT_PRESENCE_SPAN_SQL,
    "marker_replays": MARKER_REPLAYS_SQL,
    "snapshot_gaps": SNAPSHOT_GAPS_SQL,
    "runs_in_window_per_day": RUNS_IN_WINDOW_PER_DAY_SQL,
    "operating_window": OPERATING_WINDOW_SQL,
    "changed_rows": CHANGED_ROWS_SQL,
    "new_rows": NEW_ROWS_SQL,
    "merge_upsert": MERGE_UPSERT_SQL,
    "delete_missing": DELETE_MISSING_SQL,
    "mirror_sync": MIRROR_SYNC_SQL,
    "mirror_sync_null_safe": MIRROR_SYNC_NULL_SAFE_SQL,
    "mirror_sync_latest": MIRROR_SYNC_LATEST_SQL,
    "mirror_sync_to_database": MIRROR_SYNC_LATEST_SQL,
    "mirror_sync_whole_seconds": MIRROR_SYNC_WHOLE_SECONDS_SQL,
    "write_staging": WRITE_STAGING_SQL,
    "mirror_change_plan": MIRROR_CHANGE_PLAN_SQL,
    "null_hidden_changes": NULL_HIDDEN_CHANGES_SQL,
    "second_precision_drift": SECOND_PRECISION_DRIFT_SQL,
    "product_coverage_across_roots": PRODUCT_COVERAGE_ACROSS_ROOTS_SQL,
    "extension_mix": EXTENSION_MIX_SQL,
    "stale_images": STALE_IMAGES_SQL,
    "guard_non_empty": GUARD_NON_EMPTY_SQL,
    "read_catalog": READ_CATALOG_SQL,
    "publish_catalog": READ_CATALOG_SQL,
    "catalog_key_audit": CATALOG_KEY_AUDIT_SQL,
    "purge_report": PURGE_REPORT_SQL,
    "purge_summary": PURGE_SUMMARY_SQL,
    "top_reject_roots": TOP_REJECT_ROOTS_SQL,
    "root_inventory_summary": ROOT_INVENTORY_SUMMARY_SQL,
    "listing_ingest": LISTING_INGEST_SQL,
}
