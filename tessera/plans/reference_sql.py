"""DuckDB SQL stating what some jobs return, over the landed tables registered as views.

Tests compare each job with its statement here. Only jobs whose result SQL can state exactly
have an entry; the markup rules are written a second time in RE2 syntax for DuckDB.
"""

from __future__ import annotations

WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"
NUMERIC_ENTITY = r"&#([0-9]{1,7}|[xX][0-9a-fA-F]{1,6});"


def duck_strip_markup(col: str) -> str:
    """The markup rules as one DuckDB expression over ``col``."""
    e = f"coalesce({col}, '')"

    def rr(expr, pattern, repl):
        p = pattern.replace("'", "''")
        r = repl.replace("'", "''")
        return f"regexp_replace({expr}, '{p}', '{r}', 'g')"

    e = rr(e, r"(?s)<!--.*?-->", "")
    for _ in range(8):
        e = rr(e, r"\{\{[^{}]*\}\}", "")
    e = rr(e, r"\[\[[^\[\]|]*\|([^\[\]]*)\]\]", r"\1")
    e = rr(e, r"\[\[([^\[\]|]*)\]\]", r"\1")
    e = rr(e, r"\[[A-Za-z][A-Za-z0-9+.\-]*://[^\s\[\]]*[ \t]+([^\[\]]*)\]", r"\1")
    e = rr(e, r"\[[A-Za-z][A-Za-z0-9+.\-]*://[^\s\[\]]*\]", "")
    e = rr(e, r"\{\||\|\}|\|-", "")
    e = rr(e, r"\|\||!!", "")
    e = rr(e, r"(?m)^[!|]", "")
    e = rr(e, r"</?[A-Za-z][^>]*>", "")
    e = rr(e, r"(?m)^=+|=+$", "")
    e = rr(e, r"(?m)^[*#:;]+", "")
    e = rr(e, r"'{2,}", "")
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&nbsp;", " ")):
        e = f"replace({e}, '{ent}', '{ch}')"
    parts = f"regexp_split_to_array({e}, '{NUMERIC_ENTITY}')"
    ents = f"regexp_extract_all({e}, '{NUMERIC_ENTITY}')"
    decode = ("list_transform({ents}, lambda x: CASE WHEN lower(x[3]) = 'x' "
              "THEN chr(CAST(('0x' || substr(x, 4, length(x) - 4)) AS BIGINT)::INTEGER) "
              "ELSE chr(CAST(substr(x, 3, length(x) - 3) AS INTEGER)) END)").format(ents=ents)
    joined = (f"array_to_string(list_transform(range(1, len({parts}) + 1), "
              f"lambda i: {parts}[i] || coalesce({decode}[i], '')), '')")
    e = f"CASE WHEN strpos({e}, '&#') > 0 THEN {joined} ELSE {e} END"
    e = f"replace({e}, '&amp;', '&')"
    return f"trim(regexp_replace({e}, '{WS}', ' ', 'g'), ' ')"


def _ingest(snapshot_filter: str, keep_snapshot: bool) -> str:
    snap = "snapshot, " if keep_snapshot else ""
    return f"""
    SELECT {snap}id AS page_id, title, rev.id AS revision_id,
           strftime(try_strptime(rev.timestamp, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%d %H:%M:%S') AS timestamp,
           rev.contributor.id AS contributor_id,
           coalesce(rev.contributor.username, rev.contributor.ip) AS contributor_name,
           coalesce(rev.text._VALUE, '') AS text,
           CAST(length(coalesce(rev.text._VALUE, '')) AS INTEGER) AS text_length,
           rev.comment AS comment
    FROM (SELECT DISTINCT ON (snapshot, id) snapshot, id, title, revision[1] AS rev
          FROM dump_pages
          WHERE {snapshot_filter} ns = 0 AND redirect._title IS NULL AND len(revision) > 0)
    """


DUMP_PAGE_FILTER = """
SELECT DISTINCT snapshot, id AS page_id, title, CAST(len(revision) AS INTEGER) AS revision_count
FROM dump_pages
WHERE ns = 0 AND redirect._title IS NULL
"""

DUMP_INGEST = _ingest("snapshot = 3 AND", False)

LATEST_REVISION_PER_PAGE = """
WITH l AS (SELECT DISTINCT ON (snapshot, id) snapshot, id, title, revision FROM dump_pages
           WHERE ns = 0 AND redirect._title IS NULL AND len(revision) > 0),
u AS (SELECT snapshot, id, title, unnest(revision) AS rev FROM l),
b AS (SELECT *, row_number() OVER (PARTITION BY snapshot, id
                                   ORDER BY rev.timestamp DESC NULLS LAST, rev.id DESC NULLS LAST) AS rn FROM u)
SELECT snapshot, id AS page_id, title, rev.id AS revision_id,
       strftime(try_strptime(rev.timestamp, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%d %H:%M:%S') AS timestamp,
       rev.contributor.id AS contributor_id, coalesce(rev.contributor.username, rev.contributor.ip) AS contributor_name,
       coalesce(rev.text._VALUE, '') AS text, CAST(length(coalesce(rev.text._VALUE, '')) AS INTEGER) AS text_length,
       rev.comment AS comment
FROM b WHERE rn = 1
"""

ARTICLE_STATS = f"""
SELECT snapshot, count(*) AS total_articles, count(DISTINCT contributor_name) AS unique_contributors,
       avg(text_length) AS avg_text_length, max(text_length) AS max_text_length,
       min(timestamp) AS earliest_edit, max(timestamp) AS latest_edit
FROM ({_ingest("", True)}) GROUP BY snapshot
"""


def _merge(target: str, source: str) -> str:
    return f"""
    SELECT CASE WHEN t.page_id IS NULL OR (t.revision_id IS NOT NULL AND s.revision_id IS NOT NULL
                                             AND t.revision_id <> s.revision_id) THEN s.page_id ELSE t.page_id END AS page_id,
           CASE WHEN t.page_id IS NULL OR (t.revision_id IS NOT NULL AND s.revision_id IS NOT NULL
                                             AND t.revision_id <> s.revision_id) THEN 's' ELSE 't' END AS side,
           t.page_id AS t_id, s.page_id AS s_id
    FROM {target} t FULL OUTER JOIN {source} s ON t.page_id = s.page_id
    WHERE s.page_id IS NOT NULL
    """


_SNAPSHOT_CTES = ", ".join(f"s{i} AS ({_ingest(f'snapshot = {i} AND', False)})" for i in (1, 2, 3))

ARTICLES_LATEST_REFRESH = f"""
WITH {_SNAPSHOT_CTES},
t1 AS (SELECT * FROM s1),
m2 AS ({_merge('t1', 's2')}),
t2 AS (SELECT s2.* FROM m2 JOIN s2 ON m2.side = 's' AND s2.page_id = m2.page_id
       UNION ALL SELECT t1.* FROM m2 JOIN t1 ON m2.side = 't' AND t1.page_id = m2.page_id),
m3 AS ({_merge('t2', 's3')})
SELECT s3.* FROM m3 JOIN s3 ON m3.side = 's' AND s3.page_id = m3.page_id
UNION ALL SELECT t2.* FROM m3 JOIN t2 ON m3.side = 't' AND t2.page_id = m3.page_id
"""


def _outcome(n: int, target: str, source: str) -> str:
    return f"""
    SELECT {n} AS snapshot,
           count(*) FILTER (WHERE t.page_id IS NULL) AS inserted,
           count(*) FILTER (WHERE s.page_id IS NULL) AS deleted,
           count(*) FILTER (WHERE t.page_id IS NOT NULL AND s.page_id IS NOT NULL AND t.revision_id IS NOT NULL
                            AND s.revision_id IS NOT NULL AND t.revision_id <> s.revision_id) AS updated,
           count(*) FILTER (WHERE t.page_id IS NOT NULL AND s.page_id IS NOT NULL AND NOT (t.revision_id IS NOT NULL
                            AND s.revision_id IS NOT NULL AND t.revision_id <> s.revision_id)) AS kept
    FROM {target} t FULL OUTER JOIN {source} s ON t.page_id = s.page_id
    """


MERGE_OUTCOME_COUNTS = f"""
WITH {_SNAPSHOT_CTES},
empty AS (SELECT * FROM s1 WHERE false),
t1 AS (SELECT * FROM s1),
m2 AS ({_merge('t1', 's2')}),
t2 AS (SELECT s2.* FROM m2 JOIN s2 ON m2.side = 's' AND s2.page_id = m2.page_id
       UNION ALL SELECT t1.* FROM m2 JOIN t1 ON m2.side = 't' AND t1.page_id = m2.page_id)
{_outcome(1, 'empty', 's1')} UNION ALL {_outcome(2, 't1', 's2')} UNION ALL {_outcome(3, 't2', 's3')}
"""

CHANGE_SUMMARY = """
SELECT _change_type, count(*) AS count
FROM (SELECT DISTINCT * FROM page_changes)
GROUP BY _change_type
"""

CHANGE_SAMPLES = """
WITH d AS (SELECT DISTINCT * FROM page_changes),
r AS (SELECT *, row_number() OVER (PARTITION BY _change_type ORDER BY _commit_version, page_id) AS rn,
             count(*) OVER (PARTITION BY _change_type) AS type_total FROM d)
SELECT _change_type, _commit_version, _commit_timestamp, page_id, title, type_total FROM r WHERE rn <= 5
"""

CHANGES_SINCE_VERSION = "SELECT DISTINCT * FROM page_changes WHERE _commit_version >= 0"

_APPLIED = """
SELECT page_id, title, revision_id, timestamp, contributor_id, contributor_name, text, text_length, comment
FROM (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY _commit_version DESC) AS rn
      FROM (SELECT DISTINCT * FROM page_changes WHERE _change_type <> 'update_preimage'))
WHERE rn = 1 AND _change_type <> 'delete'
"""

APPLY_CHANGE_FEED = _APPLIED

_CLEANED = f"""
SELECT page_id, title, revision_id, timestamp, contributor_id, contributor_name,
       {duck_strip_markup('text')} AS text_cleaned, text_length AS text_length_original,
       CAST(length({duck_strip_markup('text')}) AS INTEGER) AS text_length_cleaned, comment
FROM ({_APPLIED})
"""

CLEANED_ARTICLES_STREAM = _CLEANED

MARKUP_STRIP = f"""
SELECT page_id, _commit_version, {duck_strip_markup('text')} AS text_cleaned
FROM (SELECT DISTINCT * FROM page_changes WHERE _change_type IN ('insert', 'update_postimage'))
"""

CLEANED_CHANGE_ROWS = f"""
SELECT page_id, title, revision_id, timestamp, contributor_id, contributor_name,
       CASE WHEN _change_type IN ('insert', 'update_postimage') THEN {duck_strip_markup('text')} END AS text_cleaned,
       text_length AS text_length_original,
       CAST(CASE WHEN _change_type IN ('insert', 'update_postimage') THEN length({duck_strip_markup('text')}) END AS INTEGER)
           AS text_length_cleaned,
       comment, _change_type, _commit_version, _commit_timestamp
FROM (SELECT DISTINCT * FROM page_changes)
"""

CHUNKABLE_ARTICLES = f"""
SELECT page_id, title, text_cleaned, revision_id, timestamp FROM ({_CLEANED})
WHERE text_cleaned IS NOT NULL AND text_cleaned <> ''
"""

CLEANING_STATS = f"""
SELECT count(*) AS total_articles, count(DISTINCT contributor_name) AS unique_contributors,
       avg(text_length_original) AS avg_original_length, avg(text_length_cleaned) AS avg_cleaned_length,
       avg(text_length_original - text_length_cleaned) AS avg_markup_removed,
       min(timestamp) AS earliest_edit, max(timestamp) AS latest_edit
FROM ({_CLEANED})
"""

_COMPARISON = f"""
SELECT o.page_id, o.title, o.text_length AS length_original, c.text_length_cleaned AS length_cleaned,
       CAST(o.text_length - c.text_length_cleaned AS INTEGER) AS markup_removed,
       substr(o.text, 1, 500) AS original_preview, substr(c.text_cleaned, 1, 500) AS cleaned_preview
FROM ({_APPLIED}) o JOIN ({_CLEANED}) c ON o.page_id = c.page_id
"""

CLEANING_COMPARISON = _COMPARISON

TOP_MARKUP_REMOVED = f"""
SELECT CAST(row_number() OVER (ORDER BY markup_removed DESC, page_id) AS INTEGER) AS rank, *
FROM ({_COMPARISON}) WHERE markup_removed IS NOT NULL
ORDER BY markup_removed DESC, page_id LIMIT 10
"""

TICK_REPLAY_CLEANUP = """
SELECT DISTINCT ON (tick_id) tick_id, symbol, ts, price, volume, received_at
FROM market_ticks WHERE price > 0
"""

DAILY_BARS_ALL_SYMBOLS = """
WITH t AS (SELECT DISTINCT ON (tick_id) * FROM market_ticks WHERE price > 0)
SELECT symbol, date_trunc('day', ts) AS bar_start,
       first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, tick_id) AS close, CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume,
       count(*) AS ticks
FROM t GROUP BY symbol, date_trunc('day', ts)
"""

SYMBOL_OVERVIEW = """
WITH t AS (SELECT DISTINCT ON (tick_id) * FROM market_ticks WHERE price > 0),
last_trade AS (SELECT symbol, max(ts) AS last_trade_ts, last(price ORDER BY ts, tick_id) AS last_trade_price
               FROM t GROUP BY symbol),
q AS (SELECT q.symbol, q.shortName AS company_name, q.currentPrice AS current_price, l.last_trade_ts, l.last_trade_price
      FROM stock_quotes q LEFT JOIN last_trade l ON q.symbol = l.symbol),
d AS (SELECT q.symbol, sum(d.dividend) AS trailing_dividends
      FROM q JOIN (SELECT DISTINCT symbol, ex_date, dividend FROM dividend_payments) d ON d.symbol = q.symbol
      WHERE d.ex_date > CAST(q.last_trade_ts AS DATE) - INTERVAL 1 YEAR AND d.ex_date <= CAST(q.last_trade_ts AS DATE)
      GROUP BY q.symbol),
r AS (SELECT symbol, count(*) AS rating_actions FROM (SELECT DISTINCT * FROM analyst_ratings) GROUP BY symbol)
SELECT q.*, coalesce(d.trailing_dividends, 0.0) AS trailing_dividends, coalesce(r.rating_actions, 0) AS rating_actions
FROM q LEFT JOIN d ON q.symbol = d.symbol LEFT JOIN r ON q.symbol = r.symbol
"""

VECTOR_TOP_K = """
WITH v AS (SELECT vec_id, embedding FROM embeddings
           WHERE embedding IS NOT NULL AND len(embedding) = (
               SELECT len(embedding) FROM embeddings WHERE embedding IS NOT NULL
               GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
             AND len(list_filter(embedding, lambda x: x IS NULL)) = 0),
p AS (SELECT a.vec_id AS query_id, b.vec_id, list_dot_product(CAST(a.embedding AS DOUBLE[]), CAST(b.embedding AS DOUBLE[])) AS score
      FROM v a, v b),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank FROM p)
SELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, score FROM r WHERE rank <= 5
"""

ALL = {
    "dump_page_filter": DUMP_PAGE_FILTER,
    "dump_ingest": DUMP_INGEST,
    "latest_revision_per_page": LATEST_REVISION_PER_PAGE,
    "article_stats": ARTICLE_STATS,
    "articles_latest_refresh": ARTICLES_LATEST_REFRESH,
    "merge_outcome_counts": MERGE_OUTCOME_COUNTS,
    "change_summary": CHANGE_SUMMARY,
    "change_samples": CHANGE_SAMPLES,
    "changes_since_version": CHANGES_SINCE_VERSION,
    "apply_change_feed": APPLY_CHANGE_FEED,
    "cleaned_articles_stream": CLEANED_ARTICLES_STREAM,
    "markup_strip": MARKUP_STRIP,
    "cleaned_change_rows": CLEANED_CHANGE_ROWS,
    "chunkable_articles": CHUNKABLE_ARTICLES,
    "cleaning_stats": CLEANING_STATS,
    "cleaning_comparison": CLEANING_COMPARISON,
    "top_markup_removed": TOP_MARKUP_REMOVED,
    "tick_replay_cleanup": TICK_REPLAY_CLEANUP,
    "daily_bars_all_symbols": DAILY_BARS_ALL_SYMBOLS,
    "symbol_overview": SYMBOL_OVERVIEW,
    "vector_top_k": VECTOR_TOP_K,
}


def _symbol_calls(tool: str) -> str:
    return rf"""
    c AS (SELECT DISTINCT ON (call_id) call_id, arguments FROM tool_calls WHERE tool = '{tool}'),
    v AS (SELECT call_id,
                 CASE WHEN json_valid(arguments) AND json_type(arguments) = 'OBJECT'
                           AND json_type(arguments, '$.symbol') = 'VARCHAR'
                           AND regexp_replace(json_extract_string(arguments, '$.symbol'), '^\s+|\s+$', '', 'g') <> ''
                      THEN json_extract_string(arguments, '$.symbol') END AS arg
          FROM c),
    r AS (SELECT call_id, arg, upper(regexp_replace(arg, '^\s+|\s+$', '', 'g')) AS symbol FROM v)
    """


DIVIDEND_HISTORY = f"""
WITH {_symbol_calls('get_dividends')},
d AS (SELECT DISTINCT symbol, ex_date, dividend FROM dividend_payments)
SELECT r.call_id, r.symbol, d.ex_date, d.dividend, CAST(NULL AS VARCHAR) AS error
FROM r JOIN d ON d.symbol = r.symbol WHERE r.arg IS NOT NULL
UNION ALL
SELECT call_id, symbol, NULL, NULL, 'No dividend data found for symbol: ' || arg FROM r
WHERE arg IS NOT NULL AND symbol NOT IN (SELECT symbol FROM d)
UNION ALL
SELECT call_id, NULL, NULL, NULL, 'Request failed' FROM r WHERE arg IS NULL
"""

ANALYST_RECOMMENDATIONS = f"""
WITH {_symbol_calls('get_recommendations')},
d AS (SELECT DISTINCT symbol, rated_on, firm, rating, prior_rating, action FROM analyst_ratings)
SELECT r.call_id, r.symbol, d.rated_on, d.firm, d.rating, d.prior_rating, d.action, CAST(NULL AS VARCHAR) AS error
FROM r JOIN d ON d.symbol = r.symbol WHERE r.arg IS NOT NULL
UNION ALL
SELECT call_id, symbol, NULL, NULL, NULL, NULL, NULL, 'No recommendations found for symbol: ' || arg FROM r
WHERE arg IS NOT NULL AND symbol NOT IN (SELECT symbol FROM d)
UNION ALL
SELECT call_id, NULL, NULL, NULL, NULL, NULL, NULL, 'Request failed' FROM r WHERE arg IS NULL
"""

STOCK_INFO = f"""
WITH {_symbol_calls('get_stock_info')},
q AS (SELECT * FROM stock_quotes WHERE regularMarketPrice IS NOT NULL)
SELECT r.call_id, CASE WHEN r.arg IS NOT NULL THEN r.symbol END AS symbol,
       q.shortName AS company_name, q.sector, q.industry, q.marketCap AS market_cap,
       q.currentPrice AS current_price, q.trailingPE AS pe_ratio, q.dividendYield AS dividend_yield,
       q.fiftyTwoWeekHigh AS high_52w, q.fiftyTwoWeekLow AS low_52w,
       CASE WHEN r.arg IS NULL THEN 'Request failed'
            WHEN q.symbol IS NULL THEN 'No data found for symbol: ' || r.arg END AS error
FROM r LEFT JOIN q ON q.symbol = r.symbol AND r.arg IS NOT NULL
"""

COMPANY_PROFILE = r"""
WITH c AS (SELECT DISTINCT ON (call_id) call_id, arguments FROM tool_calls WHERE tool = 'get_company_profile'),
v AS (SELECT call_id,
             CASE WHEN json_valid(arguments) AND json_type(arguments) = 'OBJECT'
                       AND json_type(arguments, '$.company_number') = 'VARCHAR'
                       AND regexp_replace(json_extract_string(arguments, '$.company_number'), '^\s+|\s+$', '', 'g') <> ''
                  THEN upper(regexp_replace(json_extract_string(arguments, '$.company_number'), '^\s+|\s+$', '', 'g')) END AS n
      FROM c),
r AS (SELECT call_id, n, CASE WHEN regexp_full_match(n, '[0-9]+') AND length(n) < 8 THEN lpad(n, 8, '0') ELSE n END AS num FROM v)
SELECT r.call_id, r.num AS company_number, g.title, g.company_status, g.company_type, g.date_of_creation,
       g.date_of_cessation, g.address_snippet, g.registered_office, g.sic_codes,
       CASE WHEN r.n IS NULL THEN 'Request failed' WHEN g.company_number IS NULL THEN 'HTTP 404' END AS error
FROM r LEFT JOIN registry_companies g ON g.company_number = r.num AND r.n IS NOT NULL
"""

ALL.update({
    "dividend_history": DIVIDEND_HISTORY,
    "analyst_recommendations": ANALYST_RECOMMENDATIONS,
    "stock_info": STOCK_INFO,
})


FINANCIAL_STATEMENT = r"""
WITH c AS (SELECT DISTINCT ON (call_id) call_id, arguments FROM tool_calls WHERE tool = 'get_financials'),
o AS (SELECT call_id, arguments, coalesce(json_valid(arguments) AND json_type(arguments) = 'OBJECT', false) AS obj FROM c),
v AS (SELECT call_id,
             CASE WHEN obj AND json_type(arguments, '$.symbol') = 'VARCHAR'
                       AND regexp_replace(json_extract_string(arguments, '$.symbol'), '^\s+|\s+$', '', 'g') <> ''
                  THEN json_extract_string(arguments, '$.symbol') END AS arg,
             CASE WHEN obj AND json_type(arguments, '$.statement_type') = 'VARCHAR'
                  THEN json_extract_string(arguments, '$.statement_type') END AS st
      FROM o),
r AS (SELECT call_id, arg, st, upper(regexp_replace(arg, '^\s+|\s+$', '', 'g')) AS symbol,
             st IS NOT NULL AND st NOT IN ('income', 'balance', 'cashflow') AS bad_type,
             arg IS NOT NULL AND st IN ('income', 'balance', 'cashflow') AS ok
      FROM v),
l AS (SELECT DISTINCT ON (symbol, statement_type, period_end, line_item) symbol, statement_type, period_end, line_item,
             CASE WHEN isnan(value) THEN NULL ELSE value END AS value
      FROM financial_statements)
SELECT r.call_id, r.symbol, r.st AS statement_type, l.period_end, l.line_item, l.value, CAST(NULL AS VARCHAR) AS error
FROM r JOIN l ON l.symbol = r.symbol AND l.statement_type = r.st WHERE r.ok
UNION ALL
SELECT call_id, NULL, NULL, NULL, NULL, NULL, 'No financial data found for symbol: ' || arg FROM r
WHERE ok AND NOT EXISTS (SELECT 1 FROM l WHERE l.symbol = r.symbol AND l.statement_type = r.st)
UNION ALL
SELECT call_id, NULL, NULL, NULL, NULL, NULL,
       'Invalid statement_type: ' || st || '. Use ''income'', ''balance'', or ''cashflow''' FROM r WHERE bad_type
UNION ALL
SELECT call_id, NULL, NULL, NULL, NULL, NULL, 'Request failed' FROM r WHERE NOT bad_type AND NOT ok
"""

ALL["financial_statement"] = FINANCIAL_STATEMENT


def _paged(tool: str, table: str, id_col: str, date_col: str, fields: list[str], default: int) -> str:
    def int_member(name):
        t = f"json_type(arguments, '$.{name}')"
        return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(arguments, '$.{name}') AS BIGINT) "
                f"WHEN {t} = 'VARCHAR' AND regexp_full_match(json_extract_string(arguments, '$.{name}'), '[0-9]+') "
                f"THEN CAST(json_extract_string(arguments, '$.{name}') AS BIGINT) END")

    def present(name):
        return f"coalesce(json_type(arguments, '$.{name}') NOT IN ('NULL'), false)"

    cols = ", ".join(f"x.{f}" for f in fields)
    nulls = ", ".join("NULL" for _ in fields)
    return rf"""
    WITH c AS (SELECT DISTINCT ON (call_id) call_id, arguments FROM tool_calls WHERE tool = '{tool}'),
    o AS (SELECT call_id, arguments, coalesce(json_valid(arguments) AND json_type(arguments) = 'OBJECT', false) AS obj FROM c),
    v AS (SELECT call_id,
                 CASE WHEN obj AND json_type(arguments, '$.company_number') = 'VARCHAR'
                           AND regexp_replace(json_extract_string(arguments, '$.company_number'), '^\s+|\s+$', '', 'g') <> ''
                      THEN upper(regexp_replace(json_extract_string(arguments, '$.company_number'), '^\s+|\s+$', '', 'g')) END AS n,
                 obj AND (NOT {present('items_per_page')} OR coalesce({int_member('items_per_page')} >= 1, false))
                     AND (NOT {present('start_index')} OR coalesce({int_member('start_index')} >= 0, false)) AS args_ok,
                 coalesce({int_member('items_per_page')}, {default}) AS ipp,
                 coalesce({int_member('start_index')}, 0) AS start
          FROM o),
    r AS (SELECT call_id, CASE WHEN regexp_full_match(n, '[0-9]+') AND length(n) < 8 THEN lpad(n, 8, '0') ELSE n END AS num,
                 ipp, start, n IS NOT NULL AND args_ok AS ok FROM v),
    d AS (SELECT DISTINCT ON ({id_col}) * FROM {table}),
    x AS (SELECT *, CAST(row_number() OVER (PARTITION BY company_number ORDER BY {date_col} DESC NULLS LAST, {id_col}) AS INTEGER) AS position,
                 CAST(count(*) OVER (PARTITION BY company_number) AS INTEGER) AS total_results FROM d),
    k AS (SELECT r.* FROM r WHERE ok AND num IN (SELECT company_number FROM registry_companies)),
    t AS (SELECT k.call_id, coalesce(max(x.total_results), 0) AS total_results FROM k LEFT JOIN x ON x.company_number = k.num GROUP BY k.call_id),
    p AS (SELECT k.call_id, x.position, x.{id_col}, {cols} FROM k JOIN x ON x.company_number = k.num
          WHERE x.position > k.start AND x.position <= k.start + k.ipp)
    SELECT t.call_id, p.position, p.{id_col}, {", ".join("p." + f for f in fields)}, t.total_results, CAST(NULL AS VARCHAR) AS error
    FROM t LEFT JOIN p ON p.call_id = t.call_id
    UNION ALL
    SELECT call_id, NULL, NULL, {nulls}, NULL, 'HTTP 404' FROM r
    WHERE ok AND num NOT IN (SELECT company_number FROM registry_companies)
    UNION ALL
    SELECT call_id, NULL, NULL, {nulls}, NULL, 'Request failed' FROM r WHERE NOT ok
    """


COMPANY_OFFICERS_PAGE = _paged("get_company_officers", "company_officers", "officer_id", "appointed_on",
                               ["name", "officer_role", "appointed_on", "resigned_on"], 35)
FILING_HISTORY_PAGE = _paged("get_filing_history", "company_filings", "filing_id", "filing_date",
                             ["filing_date", "filing_type", "category", "description"], 25)

ALL["company_officers_page"] = COMPANY_OFFICERS_PAGE
ALL["filing_history_page"] = FILING_HISTORY_PAGE


_DAILY_CLOSES = f"SELECT symbol, bar_start, CAST(bar_start AS DATE) AS day, close FROM ({DAILY_BARS_ALL_SYMBOLS})"

RATING_PRICE_MOVES = f"""
WITH b AS ({_DAILY_CLOSES}),
r AS (SELECT DISTINCT symbol, rated_on, firm, rating, prior_rating, action FROM analyst_ratings),
p AS (SELECT r.*, (SELECT arg_max(close, day) FROM b WHERE b.symbol = r.symbol AND b.day < r.rated_on) AS price_before,
             (SELECT arg_max(close, day) FROM b WHERE b.symbol = r.symbol AND b.day >= r.rated_on
                                                      AND b.day <= r.rated_on + 30) AS price_after FROM r)
SELECT *, price_after / price_before AS change FROM p
"""

TOTAL_RETURN_HISTORY = f"""
WITH b AS ({_DAILY_CLOSES}),
d AS (SELECT p.*, (SELECT arg_max(close, day) FROM b WHERE b.symbol = p.symbol AND b.day < p.ex_date) AS c,
             (SELECT max(day) FROM b WHERE b.symbol = p.symbol) AS last_day FROM dividend_payments p),
f AS (SELECT symbol, ex_date, 1 - max(dividend / c) AS factor FROM d
      WHERE dividend > 0 AND dividend < c AND ex_date <= last_day GROUP BY symbol, ex_date),
a AS (SELECT b.symbol, b.bar_start, b.close, b.close * coalesce(
             (SELECT product(factor) FROM f WHERE f.symbol = b.symbol AND f.ex_date > b.day), 1) AS adjusted_close FROM b)
SELECT *, adjusted_close / first_value(adjusted_close) OVER (PARTITION BY symbol ORDER BY bar_start) AS growth FROM a
"""


def _line(statement: str, item: str) -> str:
    return (f"(SELECT max(value) FROM s WHERE s.symbol = l.symbol AND s.period_end = l.period_end "
            f"AND statement_type = '{statement}' AND line_item = '{item}')")


FUNDAMENTALS_SCREEN = f"""
WITH s AS (SELECT * FROM financial_statements WHERE value IS NOT NULL AND NOT isnan(value)),
r AS (SELECT DISTINCT symbol, period_end, value FROM s WHERE statement_type = 'income' AND line_item = 'Total Revenue'),
l AS (SELECT symbol, max(period_end) AS period_end, arg_max(value, period_end) AS revenue FROM r GROUP BY symbol),
p AS (SELECT l.*, (SELECT arg_max(value, r.period_end) FROM r WHERE r.symbol = l.symbol AND r.period_end < l.period_end) AS earlier,
             {_line('income', 'Net Income')} AS income, {_line('balance', 'Long Term Debt')} AS debt,
             {_line('balance', 'Stockholders Equity')} AS equity, {_line('cashflow', 'Free Cash Flow')} AS cash FROM l)
SELECT q.symbol, q.shortName AS company_name, q.sector, p.period_end, p.revenue,
       CASE WHEN earlier > 0 THEN (revenue - earlier) / earlier END AS revenue_growth,
       CASE WHEN revenue > 0 THEN income / revenue END AS net_margin,
       CASE WHEN equity > 0 THEN debt / equity END AS debt_to_equity,
       CASE WHEN marketCap > 0 THEN cash / marketCap END AS cash_yield
FROM (SELECT DISTINCT ON (symbol) * FROM stock_quotes) q LEFT JOIN p ON p.symbol = q.symbol
"""

ARTICLE_VERSION_HISTORY = """
WITH c AS (SELECT DISTINCT ON (page_id, _commit_version) * FROM page_changes WHERE _change_type <> 'update_preimage'
           ORDER BY page_id, _commit_version, _change_type DESC),
n AS (SELECT *, lead(_commit_version) OVER w AS valid_to_version, lead(_commit_timestamp) OVER w AS valid_to
      FROM c WINDOW w AS (PARTITION BY page_id ORDER BY _commit_version))
SELECT page_id, title, revision_id, timestamp, contributor_id, contributor_name, text, text_length, comment,
       _commit_version AS valid_from_version, _commit_timestamp AS valid_from, valid_to_version, valid_to
FROM n WHERE _change_type <> 'delete'
"""

RETURN_CORRELATIONS = f"""
WITH b AS ({DAILY_BARS_ALL_SYMBOLS}),
s AS (SELECT DISTINCT symbol FROM b),
c AS (SELECT x.symbol AS a, y.symbol AS b, x.close / lag(x.close) OVER w - 1 AS ra, y.close / lag(y.close) OVER w - 1 AS rb
      FROM b x JOIN b y ON x.bar_start = y.bar_start AND x.symbol < y.symbol
      WINDOW w AS (PARTITION BY x.symbol, y.symbol ORDER BY x.bar_start)),
r AS (SELECT a, b, count(ra) AS n, CASE WHEN min(ra) < max(ra) AND min(rb) < max(rb) THEN corr(ra, rb) END AS found
      FROM c WHERE ra IS NOT NULL GROUP BY a, b)
SELECT x.symbol AS symbol_a, y.symbol AS symbol_b, coalesce(n, 0) AS return_days, found AS correlation
FROM s x JOIN s y ON x.symbol < y.symbol LEFT JOIN r ON r.a = x.symbol AND r.b = y.symbol
"""

ALL |= {
    "rating_price_moves": RATING_PRICE_MOVES,
    "total_return_history": TOTAL_RETURN_HISTORY,
    "fundamentals_screen": FUNDAMENTALS_SCREEN,
    "article_version_history": ARTICLE_VERSION_HISTORY,
    "return_correlations": RETURN_CORRELATIONS,
}
