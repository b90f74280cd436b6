"""DuckDB SQL stating what the jobs return, used to test them.

Each statement reads the tables as views named like the tables
(`event_listings`, `stop_list`, `response_pages`, `crawl_cities`,
`lookup_requests`) and returns the job's columns. The statements are
written independently of the Spark code: RAKE here is tokens joined with
the stop list and string aggregation, not arrays and windows.
"""

from __future__ import annotations

# White space removed by the strip rules: space, tab, LF, VT, FF, CR.
WS = r"[ \t\n\x0B\f\r]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def _city_key(expr: str, retrim: bool = False) -> str:
    key = f"regexp_replace(lower({_strip(expr)}), '\\p{{Nd}}', '', 'g')"
    return _strip(key) if retrim else key


def _clean(expr: str) -> str:
    return f"translate(regexp_replace({expr}, '[^\\x00-\\x7F]', '', 'g'), ',', ' ')"


HTML_RE2 = (
    r"(?is)<(?:script|style)\b[^>]*>(.*?)</(?:script|style)\s*>"
    r"|<!--.*?-->"
    r"""|<[!?/]?[a-z](?:"[^"]*"|'[^']*'|[^'">])*>"""
    r"|&#?[a-z0-9]+;"
)


def _strip_html(expr: str) -> str:
    return f"regexp_replace({expr}, '{HTML_RE2.replace(chr(39), chr(39) * 2)}', '\\1', 'g')"


def _flat(expr: str) -> str:
    return f"replace(replace({expr}, chr(10), ' '), chr(13), '')"


def _description(expr: str) -> str:
    return _strip_html(_flat(_clean(expr)))


STOP_WORDS_CTE = f"""
stop_words AS (
  SELECT DISTINCT lower(w) AS word FROM (
    SELECT unnest(regexp_split_to_array(b, '{WS}+')) AS w
    FROM (SELECT {_strip('line')} AS b FROM stop_list) s
    WHERE b <> '' AND NOT starts_with(b, '#')) u
  WHERE w <> '')"""

# RAKE over a `texts(tid, text)` relation; gives rk_cands and rk_ranked(tid, phrase, score, rank).
RAKE_CTES = r"""
rk_split AS (
  SELECT tid, regexp_split_to_array(
           regexp_replace(lower(text), '[.!?,;:()\[\]"|\t\r\n]', ' | ', 'g'), '[ \f\x0B]+') AS toks
  FROM texts),
rk_tokens AS (SELECT tid, unnest(toks) AS tok, generate_subscripts(toks, 1) AS tpos FROM rk_split),
rk_marked AS (
  SELECT t.tid, t.tpos, CASE WHEN s.word IS NOT NULL OR t.tok = '-' THEN '|' ELSE t.tok END AS tok
  FROM rk_tokens t LEFT JOIN stop_words s ON s.word = t.tok),
rk_joined AS (SELECT tid, string_agg(tok, ' ' ORDER BY tpos) AS s FROM rk_marked GROUP BY tid),
rk_cands AS (
  SELECT tid, trim(p) AS phrase
  FROM (SELECT tid, unnest(string_split(s, '|')) AS p FROM rk_joined) c
  WHERE trim(p) <> ''),
rk_stats AS (
  SELECT tid, word, count(*) AS freq, sum(n) AS deg
  FROM (SELECT tid, unnest(string_split(phrase, ' ')) AS word, len(string_split(phrase, ' ')) AS n
        FROM rk_cands) o
  GROUP BY tid, word),
rk_scored AS (
  SELECT p.tid, p.phrase, CAST(sum((st.deg * 720720) // st.freq) AS BIGINT) AS score
  FROM (SELECT tid, phrase, unnest(string_split(phrase, ' ')) AS word
        FROM (SELECT DISTINCT tid, phrase FROM rk_cands) d) p
  JOIN rk_stats st ON st.tid = p.tid AND st.word = p.word
  GROUP BY p.tid, p.phrase),
rk_ranked AS (
  SELECT tid, phrase, score, row_number() OVER (PARTITION BY tid ORDER BY score DESC, phrase) AS rank
  FROM rk_scored)"""

KEEP_WORD = r"regexp_full_match(word, '[\p{L}\p{N}]+') AND length(word) > 2"

# ---------------------------------------------------------------- phrases

FIELD_TEXTS_CTE = """
field_rows AS (
  SELECT event_id, city, 'event_name' AS field, event_name AS text FROM event_listings
  UNION ALL SELECT event_id, city, 'group_name', group_name FROM event_listings
  UNION ALL SELECT event_id, city, 'description', description FROM event_listings),
texts AS (
  SELECT hash(field, text) AS tid, field, text, count(*) AS rows
  FROM field_rows WHERE text IS NOT NULL GROUP BY field, text)"""

RAKE_PHRASES_SQL = f"""
WITH {STOP_WORDS_CTE}, {FIELD_TEXTS_CTE}, {RAKE_CTES}
SELECT t.field, t.text, r.phrase, r.score, CAST(r.rank AS INTEGER) AS rank, t.rows
FROM rk_ranked r JOIN texts t ON t.tid = r.tid"""

TOP_PHRASES_SQL = RAKE_PHRASES_SQL + "\nWHERE r.rank <= 5"

WORD_FILTER_SQL = f"""
WITH {STOP_WORDS_CTE}, {FIELD_TEXTS_CTE}, {RAKE_CTES},
toks AS (SELECT DISTINCT unnest(string_split(phrase, ' ')) AS word FROM rk_cands)
SELECT word, {KEEP_WORD} AS keep FROM toks"""

STOPLIST_SCAN_SQL = f"WITH {STOP_WORDS_CTE} SELECT word FROM stop_words"

# ---------------------------------------------------------------- weighted


def _weighted_occ(fields: dict[str, float], top: dict[str, int], retrim: bool = False) -> str:
    parts = " UNION ALL ".join(f"SELECT city, '{f}' AS field, {f} AS text FROM keyed" for f in fields)
    weight = "CASE field " + " ".join(f"WHEN '{f}' THEN {w}" for f, w in fields.items()) + " END"
    keep = " AND ".join(f"(t.field <> '{f}' OR r.rank <= {k})" for f, k in top.items()) or "TRUE"
    return f"""
keyed AS (SELECT {_city_key('city', retrim)} AS city, {', '.join(fields)}
          FROM event_listings WHERE city IS NOT NULL),
frows AS ({parts}),
texts AS (SELECT hash(city, field, text) AS tid, city, field, text, count(*) AS rows
          FROM frows WHERE text IS NOT NULL GROUP BY city, field, text),
{RAKE_CTES},
words AS (SELECT t.city, t.field, t.rows, unnest(string_split(r.phrase, ' ')) AS word
          FROM rk_ranked r JOIN texts t ON t.tid = r.tid WHERE {keep}),
wocc AS (SELECT city, field, rows, lower(word) AS word, {weight} AS weight FROM words WHERE {KEEP_WORD}),
wscores AS (SELECT city, word, CAST(sum(rows * weight) AS DOUBLE) AS score FROM wocc GROUP BY city, word),
wranked AS (SELECT city, word, score,
                   CAST(row_number() OVER (PARTITION BY city ORDER BY score DESC, word) AS INTEGER) AS rank
            FROM wscores)"""


WEIGHTS = {"event_name": 2.0, "group_name": 1.5, "description": 1.0}
WEIGHTED = f"WITH {STOP_WORDS_CTE}, {_weighted_occ(WEIGHTS, {'description': 5})}"

WEIGHTED_CITY_KEYWORDS_SQL = WEIGHTED + "\nSELECT city, word, score, rank FROM wranked"

WEIGHTED_CITY_KEYWORDS_NO_DESC_SQL = (
    f"WITH {STOP_WORDS_CTE}, {_weighted_occ({'event_name': 2.0, 'group_name': 1.5}, {})}"
    "\nSELECT city, word, score, rank FROM wranked"
)

WEIGHTED_CITY_KEYWORDS_RETRIM_SQL = (
    f"WITH {STOP_WORDS_CTE}, {_weighted_occ(WEIGHTS, {'description': 5}, retrim=True)}"
    "\nSELECT city, word, score, rank FROM wranked"
)

WEIGHTED_CITY_KEYWORDS_AS_SHIPPED_SQL = WEIGHTED + """
SELECT city, word, 1.0::DOUBLE AS score,
       CAST(row_number() OVER (PARTITION BY city ORDER BY word) AS INTEGER) AS rank
FROM wranked"""

FIELD_WEIGHTS_SQL = WEIGHTED + """
SELECT city, field, word, CAST(sum(rows * weight) AS DOUBLE) AS score FROM wocc GROUP BY city, field, word"""

UNION_FIELDS_SQL = WEIGHTED + """
SELECT city, field, word, CAST(weight AS DOUBLE) AS weight FROM wocc, range(rows) r(i)"""

LIST_HEAD_SQL = WEIGHTED + "\nSELECT city, CAST(rank - 1 AS INTEGER) AS pos, word FROM wranked WHERE rank <= 6"

LIST_LENGTH_SQL = WEIGHTED + "\nSELECT city, count(*) AS n FROM wranked GROUP BY city"

APPROX_CITY_TOP_KEYWORDS_SQL = WEIGHTED + "\nSELECT city, word, score AS est_score, rank FROM wranked WHERE rank <= 10"

APPROX_CITY_VOCABULARY_SIZE_SQL = WEIGHTED + "\nSELECT city, CAST(count(*) AS DOUBLE) AS est_words FROM wranked GROUP BY city"

DOCUMENT_SINK_SQL = WEIGHTED + f""",
keys AS (SELECT DISTINCT {_city_key('city')} AS city FROM event_listings WHERE city IS NOT NULL)
SELECT k.city, coalesce((SELECT list(w.word ORDER BY w.rank) FROM wranked w WHERE w.city = k.city), []::VARCHAR[]) AS events
FROM keys k"""

# ---------------------------------------------------------------- unweighted

UNWEIGHTED = f"""
WITH {STOP_WORDS_CTE},
texts AS (
  SELECT hash(city, text) AS tid, city, text, count(*) AS rows
  FROM (SELECT city, concat_ws(' ', event_name, description, group_name) AS text
        FROM event_listings WHERE city IS NOT NULL) s
  GROUP BY city, text),
{RAKE_CTES},
occ AS (SELECT t.city, t.rows, unnest(string_split(r.phrase, ' ')) AS word
        FROM rk_ranked r JOIN texts t ON t.tid = r.tid WHERE r.rank <= 5),
counts AS (SELECT city, word, CAST(sum(rows) AS BIGINT) AS n FROM occ GROUP BY city, word),
by_city AS (SELECT city, word, CAST(n AS DOUBLE) AS score,
                   CAST(row_number() OVER (PARTITION BY city ORDER BY n DESC, word) AS INTEGER) AS rank FROM counts),
by_word AS (SELECT word, city, CAST(n AS DOUBLE) AS score,
                   CAST(row_number() OVER (PARTITION BY word ORDER BY n DESC, city) AS INTEGER) AS rank FROM counts)"""

CITY_WORD_COUNTS_SQL = UNWEIGHTED + "\nSELECT city, word, n FROM counts"
WORD_CITY_COUNTS_SQL = UNWEIGHTED + "\nSELECT word, city, n FROM counts"
INVERT_PAIRS_SQL = UNWEIGHTED + "\nSELECT word, city FROM occ, range(rows) r(i)"
CITY_KEYWORDS_SQL = UNWEIGHTED + "\nSELECT city, word, score, rank FROM by_city"
KEYWORD_CITIES_SQL = UNWEIGHTED + "\nSELECT word, city, score, rank FROM by_word"
CITY_KEYWORDS_REVERSED_SQL = UNWEIGHTED + """
SELECT city, CAST(count(*) OVER (PARTITION BY city) - rank AS INTEGER) AS pos, word FROM by_city"""
LIST_SINK_TAIL_SQL = UNWEIGHTED + """
SELECT word, CAST(rank - 1 AS INTEGER) AS pos, city FROM by_word
UNION ALL
SELECT word, CAST(count(*) OVER (PARTITION BY word) + rank - 1 AS INTEGER) AS pos, city FROM by_word"""
RANKED_LISTS_SQL = UNWEIGHTED + "\nSELECT word, list(city ORDER BY rank) AS cities FROM by_word GROUP BY word"
WORD_CITY_BAG_SQL = UNWEIGHTED + "\nSELECT word, list(city ORDER BY city) AS cities FROM occ, range(rows) r(i) GROUP BY word"
CITY_WORD_BAG_SQL = UNWEIGHTED + """,
bag AS (SELECT city, list(word ORDER BY word) AS words FROM occ, range(rows) r(i) GROUP BY city)
SELECT c.city, coalesce(b.words, []::VARCHAR[]) AS words
FROM (SELECT DISTINCT city FROM event_listings WHERE city IS NOT NULL) c LEFT JOIN bag b ON b.city = c.city"""
APPROX_KEYWORD_CITY_REACH_SQL = UNWEIGHTED + "\nSELECT word, CAST(count(*) AS DOUBLE) AS est_cities FROM counts GROUP BY word"

KEYWORD_COUNTS_SQL = f"""
WITH {STOP_WORDS_CTE},
texts AS (
  SELECT hash(city, text) AS tid, city, text, count(*) AS rows
  FROM (SELECT coalesce(city, ' ') AS city,
               coalesce(event_name, ' ') || ' ' || coalesce(description, ' ') || ' ' || coalesce(group_name, ' ') AS text
        FROM event_listings) s
  GROUP BY city, text),
{RAKE_CTES},
occ AS (SELECT t.city, t.rows, unnest(string_split(r.phrase, ' ')) AS word
        FROM rk_ranked r JOIN texts t ON t.tid = r.tid WHERE r.rank <= 5),
counts AS (SELECT city, word, CAST(sum(rows) AS BIGINT) AS n FROM occ GROUP BY city, word)
SELECT 'city_words' AS direction, city AS key, map_from_entries(list((word, n) ORDER BY word)) AS counts
FROM counts GROUP BY city
UNION ALL
SELECT 'word_cities', word, map_from_entries(list((city, n) ORDER BY city)) FROM counts GROUP BY word"""

# ---------------------------------------------------------------- listing table

STRING_COLS = ["event_id", "event_name", "description", "country", "city", "address", "location",
               "group_name", "group_desc", "group_urlname"]
LISTING_COLS = ["event_id", "event_name", "description", "venue_id", "country", "city", "address", "location",
                "longitude", "lattitude", "group_id", "group_name", "group_desc", "group_lon", "group_lat",
                "group_urlname"]

SELECT_COLUMNS_SQL = "SELECT event_id, event_name, description, city, group_name FROM event_listings"
FILL_MISSING_SQL = "SELECT " + ", ".join(
    f"coalesce({c}, ' ') AS {c}" if c in STRING_COLS else c for c in LISTING_COLS
) + " FROM event_listings"
CONCAT_TEXT_SQL = "SELECT event_id, city, concat_ws(' ', event_name, description, group_name) AS text FROM event_listings"
FIELD_TEXTS_SQL = f"WITH {FIELD_TEXTS_CTE.split('texts AS')[0].rstrip().rstrip(',')} SELECT * FROM field_rows"
NORMALIZE_CITY_SQL = f"""
SELECT city, {_city_key('city')} AS city_key FROM (SELECT DISTINCT city FROM event_listings WHERE city IS NOT NULL) c"""
CITY_KEY_VARIANTS_SQL = f"""
SELECT {_city_key('city')} AS city_key, count(DISTINCT city) AS spellings, count(*) AS listings,
       min(city) AS shortest, max(city) AS longest
FROM event_listings WHERE city IS NOT NULL GROUP BY 1"""
LISTING_REPEATS_SQL = f"""
WITH v AS (SELECT {', '.join(LISTING_COLS)}, count(*) AS copies FROM event_listings GROUP BY ALL)
SELECT event_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS versions, count(DISTINCT city) AS cities
FROM v GROUP BY event_id HAVING sum(copies) > 1"""

# ---------------------------------------------------------------- lookups

REQUESTS = """
reqs AS (SELECT DISTINCT request_id, route, param, requested_at FROM lookup_requests)"""

FIND_KEYWORDS_SQL = WEIGHTED + f""", {REQUESTS}
SELECT q.request_id, CAST(w.rank - 1 AS INTEGER) AS pos, w.word
FROM reqs q JOIN wranked w ON w.city = q.param WHERE q.route = '/findevents' AND w.rank <= 6"""

FIND_KEYWORDS_NORMALIZED_SQL = WEIGHTED + f""", {REQUESTS}
SELECT q.request_id, CAST(w.rank - 1 AS INTEGER) AS pos, w.word
FROM reqs q JOIN wranked w ON w.city = {_city_key('q.param')} WHERE q.route = '/findevents' AND w.rank <= 6"""

FIND_CITIES_SQL = UNWEIGHTED + f""", {REQUESTS}
SELECT q.request_id, CAST(b.rank - 1 AS INTEGER) AS pos, b.city
FROM reqs q JOIN by_word b ON b.word = q.param WHERE q.route = '/findcities' AND b.rank <= 6"""

FIND_CITY_DOCUMENTS_SQL = DOCUMENT_SINK_SQL.replace(
    "\nSELECT k.city, coalesce(", ",\ndocs AS (SELECT k.city, coalesce("
).replace("\nFROM keys k", "\nFROM keys k)") + f""", {REQUESTS}
SELECT q.request_id, d.city, d.events FROM reqs q JOIN docs d ON d.city = q.param WHERE q.route = '/:msg'"""

NORMALIZE_WORD_SQL = f"""
SELECT DISTINCT request_id, param, lower({_strip('param')}) AS word
FROM lookup_requests WHERE route = '/findcities' AND param IS NOT NULL"""

# ---------------------------------------------------------------- ingest

PAGES_CTE = """
valid AS (
  SELECT page_id, city_pos, page_no, fetched_at, body,
         CASE WHEN json_valid(body) THEN body END AS vbody
  FROM response_pages),
dec AS (
  SELECT page_id, city_pos, page_no, fetched_at,
         coalesce(json_type(vbody) = 'OBJECT', false) AS is_json,
         CASE WHEN json_type(vbody) = 'OBJECT' THEN vbody END AS body
  FROM valid),
pages AS (
  SELECT *, is_json AND coalesce(list_contains(json_keys(body), 'problem'), false) AS has_problem,
         TRY_CAST(json_extract(body, '$.meta.count') AS BIGINT) AS meta_count,
         CASE WHEN json_type(body, '$.results') = 'ARRAY'
              THEN CAST(json_array_length(body, '$.results') AS INTEGER) END AS n_results
  FROM dec),
flags AS (
  SELECT *, (NOT is_json OR has_problem OR meta_count IS NULL OR meta_count = 0) AS is_stop FROM pages),
chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city_pos, page_no
                                             ORDER BY fetched_at DESC, page_id DESC) AS v FROM flags
                 WHERE page_no >= 0) x WHERE v = 1),
runs AS (
  SELECT *, page_no = row_number() OVER (PARTITION BY city_pos ORDER BY page_no) - 1 AS contiguous,
         coalesce(sum(CAST(is_stop AS INTEGER)) OVER (PARTITION BY city_pos ORDER BY page_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stops_before
  FROM chosen)"""


def _listing_cols(el: str) -> str:
    def s(path: str) -> str:
        return f"json_extract_string({el}, '{path}')"

    def has(path: str) -> str:
        return f"json_type({el}, '{path}') = 'OBJECT'"

    cols = {
        "event_id": _clean(s("$.id")),
        "event_name": _clean(s("$.name")),
        "description": _description(s("$.description")),
        "venue_id": f"TRY_CAST({s('$.venue.id')} AS BIGINT)",
        "country": _clean(s("$.venue.localized_country_name")),
        "city": _clean(s("$.venue.city")),
        "address": _clean(s("$.venue.address_1")),
        "location": _clean(s("$.venue.name")),
        "longitude": f"TRY_CAST({s('$.venue.lon')} AS DOUBLE)",
        "lattitude": f"TRY_CAST({s('$.venue.lat')} AS DOUBLE)",
        "group_id": f"TRY_CAST({s('$.group.id')} AS BIGINT)",
        "group_name": _clean(s("$.group.name")),
        "group_desc": f"CASE WHEN {has('$.group')} THEN coalesce({_clean(s('$.group.who'))}, '') END",
        "group_lon": f"TRY_CAST({s('$.group.group_lon')} AS DOUBLE)",
        "group_lat": f"TRY_CAST({s('$.group.group_lat')} AS DOUBLE)",
        "group_urlname": _clean(s("$.group.urlname")),
    }
    return ", ".join(f"{v} AS {k}" for k, v in cols.items())


EXPLODED_CTE = """
good AS (SELECT * FROM flags WHERE is_json AND NOT has_problem),
els AS (
  SELECT page_id, city_pos, page_no, unnest(json_extract(body, '$.results[*]')) AS el,
         CAST(generate_subscripts(json_extract(body, '$.results[*]'), 1) - 1 AS INTEGER) AS pos
  FROM good)"""

SEED_SCAN_SQL = "SELECT city_pos, city, state FROM crawl_cities"
PAGE_DECODE_SQL = f"""WITH {PAGES_CTE}
SELECT page_id, city_pos, page_no, is_json, has_problem,
       CASE WHEN is_json THEN json_extract_string(body, '$.problem') END AS problem, meta_count, n_results
FROM pages"""
GOOD_PAGES_SQL = f"""WITH {PAGES_CTE}
SELECT page_id, city_pos, page_no, CAST(fetched_at AS TIMESTAMP) AS fetched_at
FROM pages WHERE is_json AND NOT has_problem"""
EXPLODE_RESULTS_SQL = f"""WITH {PAGES_CTE}, {EXPLODED_CTE}
SELECT page_id, pos, json_extract_string(el, '$.id') AS id, json_extract_string(el, '$.name') AS name,
       json_extract_string(el, '$.description') AS description,
       json_type(el, '$.group') IS NOT NULL AS has_group,
       json_type(el, '$.venue') IS NOT NULL AS has_venue
FROM els"""
DROP_NON_ASCII_SQL = f"""WITH {PAGES_CTE}, {EXPLODED_CTE}
SELECT page_id, pos, regexp_replace(json_extract_string(el, '$.name'), '[^\\x00-\\x7F]', '', 'g') AS name_ascii FROM els"""
REPLACE_COMMAS_SQL = f"""WITH {PAGES_CTE}, {EXPLODED_CTE}
SELECT page_id, pos, translate(json_extract_string(el, '$.name'), ',', ' ') AS name_clean FROM els"""
FLATTEN_NEWLINES_SQL = f"""WITH {PAGES_CTE}, {EXPLODED_CTE}
SELECT page_id, pos, {_flat("json_extract_string(el, '$.description')")} AS description_flat FROM els"""
STRIP_HTML_SQL = f"""WITH {PAGES_CTE}, {EXPLODED_CTE}
SELECT page_id, pos, {_strip_html("json_extract_string(el, '$.description')")} AS description_text FROM els"""
FLATTEN_LISTING_SQL = f"""WITH {PAGES_CTE}, {EXPLODED_CTE}
SELECT page_id, pos, {_listing_cols('el')} FROM els"""

INGEST_CTE = f"""{PAGES_CTE},
used AS (SELECT * FROM runs WHERE contiguous AND stops_before = 0 AND NOT is_stop),
uels AS (
  SELECT city_pos, page_no, unnest(json_extract(body, '$.results[*]')) AS el,
         CAST(generate_subscripts(json_extract(body, '$.results[*]'), 1) - 1 AS INTEGER) AS pos
  FROM used),
ingested AS (SELECT city_pos, page_no, pos, {_listing_cols('el')} FROM uels)"""

INGEST_LISTINGS_SQL = f"WITH {INGEST_CTE}\nSELECT * FROM ingested"

LISTING_CSV_SCAN_SQL = f"WITH {INGEST_CTE}\nSELECT " + ", ".join(
    f"nullif(CAST({c} AS VARCHAR), '') AS {c}" for c in LISTING_COLS
) + " FROM ingested"

LISTING_TYPED_SCAN_SQL = f"WITH {INGEST_CTE}\nSELECT " + ", ".join(
    f"nullif({c}, '') AS {c}" if c in STRING_COLS else c for c in LISTING_COLS
) + " FROM ingested"

_GROUP_COLS = ["group_id", "group_name", "group_desc", "group_lon", "group_lat", "group_urlname"]
_VENUE_COLS = ["venue_id", "country", "city", "address", "location", "longitude", "lattitude"]
INGEST_LISTINGS_CARRY_FORWARD_SQL = f"""WITH {INGEST_CTE},
flags2 AS (
  SELECT i.*, json_type(u.el, '$.id') IS NOT NULL AS has_id, json_type(u.el, '$.name') IS NOT NULL AS has_name,
         json_type(u.el, '$.description') IS NOT NULL AS has_desc,
         json_type(u.el, '$.group') IS NOT NULL AS has_group, json_type(u.el, '$.venue') IS NOT NULL AS has_venue
  FROM ingested i JOIN uels u USING (city_pos, page_no, pos)),
carried AS (
  SELECT city_pos, page_no, pos,
    struct_extract(coalesce(CASE WHEN has_id THEN struct_pack(v := event_id) END,
             last(CASE WHEN has_id THEN struct_pack(v := event_id) END IGNORE NULLS) OVER w), 'v') AS event_id,
    struct_extract(coalesce(CASE WHEN has_name THEN struct_pack(v := event_name) END,
             last(CASE WHEN has_name THEN struct_pack(v := event_name) END IGNORE NULLS) OVER w), 'v') AS event_name,
    struct_extract(coalesce(CASE WHEN has_desc THEN struct_pack(v := description) END,
             last(CASE WHEN has_desc THEN struct_pack(v := description) END IGNORE NULLS) OVER w), 'v') AS description,
    coalesce(CASE WHEN has_group THEN struct_pack({', '.join(_GROUP_COLS)}) END,
             last(CASE WHEN has_group THEN struct_pack({', '.join(_GROUP_COLS)}) END IGNORE NULLS) OVER w) AS g,
    coalesce(CASE WHEN has_venue THEN struct_pack({', '.join(_VENUE_COLS)}) END,
             last(CASE WHEN has_venue THEN struct_pack({', '.join(_VENUE_COLS)}) END IGNORE NULLS) OVER w) AS v
  FROM flags2
  WINDOW w AS (PARTITION BY city_pos ORDER BY page_no, pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT city_pos, page_no, pos, """ + ", ".join(
    f"g.{c} AS {c}" if c in _GROUP_COLS else f"v.{c} AS {c}" if c in _VENUE_COLS else c for c in LISTING_COLS
) + " FROM carried"

CRAWL_RESUME_POINTS_SQL = f"""WITH {PAGES_CTE},
inrun AS (SELECT * FROM runs WHERE contiguous AND stops_before = 0),
per_line AS (
  SELECT city_pos, count(*) AS pages, sum(coalesce(n_results, 0)) AS listings, max(page_no) AS last_page,
         max(CASE WHEN NOT is_stop THEN NULL WHEN NOT is_json THEN 'broken'
                  WHEN has_problem THEN 'refused' ELSE 'done' END) AS stop_kind
  FROM inrun GROUP BY city_pos)
SELECT c.city_pos, c.city, c.state,
       CASE WHEN p.pages IS NULL THEN 'pending' WHEN p.stop_kind IS NULL THEN 'open' ELSE p.stop_kind END AS status,
       CAST(CASE WHEN p.pages IS NULL THEN 0 WHEN p.stop_kind IS NULL THEN p.last_page + 1 END AS INTEGER) AS next_page,
       CAST(coalesce(p.pages, 0) AS BIGINT) AS pages, CAST(coalesce(p.listings, 0) AS BIGINT) AS listings
FROM crawl_cities c LEFT JOIN per_line p ON p.city_pos = c.city_pos"""

CRAWL_OUTCOMES_SQL = f"""WITH r AS ({CRAWL_RESUME_POINTS_SQL})
SELECT status, count(*) AS lines, CAST(sum(pages) AS BIGINT) AS pages, CAST(sum(listings) AS BIGINT) AS listings
FROM r GROUP BY status"""


# ---------------------------------------------------------------- serving

SERVING_INDEX_BUILD_SQL = f"""
SELECT 'word_cities' AS index, word AS key, CAST(rank - 1 AS INTEGER) AS pos, city AS value
FROM ({KEYWORD_CITIES_SQL}) k
UNION ALL
SELECT 'city_words', city, CAST(rank - 1 AS INTEGER), word FROM ({WEIGHTED_CITY_KEYWORDS_SQL}) w"""

_INGESTED = f"ingested_listings AS ({INGEST_LISTINGS_SQL})"

PAGES_TO_SERVING_INDEX_SQL = f"WITH {_INGESTED}\n" + SERVING_INDEX_BUILD_SQL.replace(
    "event_listings", "ingested_listings"
)

CITY_INDEX_UPSERT_SQL = f"""
WITH {_INGESTED},
stored AS (SELECT city, CAST(rank - 1 AS INTEGER) AS pos, word FROM ({WEIGHTED_CITY_KEYWORDS_SQL}) s),
batch AS (SELECT city, CAST(rank - 1 AS INTEGER) AS pos, word
          FROM ({WEIGHTED_CITY_KEYWORDS_SQL.replace("event_listings", "ingested_listings")}) b),
bkeys AS (SELECT DISTINCT {_city_key('city')} AS city FROM ingested_listings WHERE city IS NOT NULL)
SELECT * FROM batch
UNION ALL
SELECT * FROM stored WHERE city NOT IN (SELECT city FROM bkeys)"""

LOOKUP_MISSES_SQL = f"""
WITH {REQUESTS},
answered AS (
  SELECT DISTINCT '/findevents' AS route, city AS key FROM ({WEIGHTED_CITY_KEYWORDS_SQL}) w
  UNION ALL SELECT DISTINCT '/findcities', word FROM ({KEYWORD_CITIES_SQL}) k
  UNION ALL SELECT DISTINCT '/:msg', {_city_key('city')} FROM event_listings WHERE city IS NOT NULL)
SELECT route, param, count(*) AS misses
FROM reqs q
WHERE NOT EXISTS (SELECT 1 FROM answered a WHERE a.route = q.route AND a.key = q.param)
GROUP BY route, param"""


REQUEST_VOLUME_SQL = LOOKUP_MISSES_SQL.split("SELECT route, param, count(*) AS misses")[0] + """
SELECT route, DATE '1970-01-01' + CAST(epoch_us(requested_at) // 86400000000 AS INTEGER) AS day,
       count(*) AS requests,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM answered a WHERE a.route = q.route AND a.key = q.param)) AS answered,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM answered a WHERE a.route = q.route AND a.key = q.param)) AS missed
FROM reqs q
GROUP BY 1, 2"""


WEEKLY_TOPIC_IMPRESSIONS_SQL = WEIGHTED + f""", {REQUESTS},
asked AS (
  SELECT DATE '1970-01-01' + CAST(epoch_us(requested_at) // 86400000000 AS INTEGER) AS day, param
  FROM reqs WHERE route = '/findevents' AND param IS NOT NULL)
SELECT CAST(day - CAST(((day - DATE '1970-01-05') % 7 + 7) % 7 AS INTEGER) AS DATE) AS week, w.word,
       count(*) AS impressions, count(DISTINCT a.param) AS cities
FROM asked a JOIN wranked w ON w.city = a.param AND w.rank <= 6
GROUP BY 1, 2"""

STALE_CITY_LINES_SQL = """
WITH last AS (SELECT city_pos, max(fetched_at) AS last_fetched FROM response_pages GROUP BY city_pos),
as_of AS (SELECT max(fetched_at) AS t FROM response_pages),
lines AS (
  SELECT c.city_pos, c.city, c.state, l.last_fetched,
         CAST(floor((epoch_us((SELECT t FROM as_of)) - epoch_us(l.last_fetched)) / 1000000) AS BIGINT) AS idle_seconds
  FROM crawl_cities c LEFT JOIN last l ON l.city_pos = c.city_pos)
SELECT * FROM lines WHERE last_fetched IS NULL OR idle_seconds >= 604800"""

PAGE_RETRIES_SQL = f"""WITH {PAGES_CTE},
v AS (SELECT *, coalesce(n_results, 0) AS n,
             row_number() OVER (PARTITION BY city_pos, page_no ORDER BY fetched_at DESC, page_id DESC) AS pick,
             count(*) OVER (PARTITION BY city_pos, page_no) AS versions,
             max(coalesce(n_results, 0)) OVER (PARTITION BY city_pos, page_no) AS max_results
      FROM flags WHERE page_no >= 0)
SELECT city_pos, page_no, versions, page_id AS chosen_page_id, CAST(n AS INTEGER) AS chosen_results,
       CAST(max_results AS INTEGER) AS max_results, CAST(max_results - n AS INTEGER) AS lost_results
FROM v WHERE pick = 1 AND versions > 1"""


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL over the table views."""
    return {
        "stoplist_scan": STOPLIST_SCAN_SQL,
        "rake_phrases": RAKE_PHRASES_SQL,
        "top_phrases": TOP_PHRASES_SQL,
        "word_filter": WORD_FILTER_SQL,
        "weighted_city_keywords": WEIGHTED_CITY_KEYWORDS_SQL,
        "weighted_city_keywords_no_desc": WEIGHTED_CITY_KEYWORDS_NO_DESC_SQL,
        "weighted_city_keywords_retrim": WEIGHTED_CITY_KEYWORDS_RETRIM_SQL,
        "weighted_city_keywords_as_shipped": WEIGHTED_CITY_KEYWORDS_AS_SHIPPED_SQL,
        "streaming_weighted_city_keywords": WEIGHTED_CITY_KEYWORDS_SQL,
        "field_weights": FIELD_WEIGHTS_SQL,
        "union_fields": UNION_FIELDS_SQL,
        "list_head": LIST_HEAD_SQL,
        "list_length": LIST_LENGTH_SQL,
        "approx_city_top_keywords": APPROX_CITY_TOP_KEYWORDS_SQL,
        "document_sink": DOCUMENT_SINK_SQL,
        "city_word_counts": CITY_WORD_COUNTS_SQL,
        "word_city_counts": WORD_CITY_COUNTS_SQL,
        "invert_pairs": INVERT_PAIRS_SQL,
        "city_keywords": CITY_KEYWORDS_SQL,
        "keyword_cities": KEYWORD_CITIES_SQL,
        "city_keywords_reversed": CITY_KEYWORDS_REVERSED_SQL,
        "list_sink_tail": LIST_SINK_TAIL_SQL,
        "ranked_lists": RANKED_LISTS_SQL,
        "word_city_bag": WORD_CITY_BAG_SQL,
        "city_word_bag": CITY_WORD_BAG_SQL,
        "keyword_counts": KEYWORD_COUNTS_SQL,
        "select_columns": SELECT_COLUMNS_SQL,
        "fill_missing": FILL_MISSING_SQL,
        "concat_text": CONCAT_TEXT_SQL,
        "field_texts": FIELD_TEXTS_SQL,
        "normalize_city": NORMALIZE_CITY_SQL,
        "city_key_variants": CITY_KEY_VARIANTS_SQL,
        "listing_repeats": LISTING_REPEATS_SQL,
        "find_keywords": FIND_KEYWORDS_SQL,
        "streaming_find_keywords": FIND_KEYWORDS_SQL,
        "find_keywords_normalized": FIND_KEYWORDS_NORMALIZED_SQL,
        "find_cities": FIND_CITIES_SQL,
        "find_city_documents": FIND_CITY_DOCUMENTS_SQL,
        "normalize_word": NORMALIZE_WORD_SQL,
        "seed_scan": SEED_SCAN_SQL,
        "page_decode": PAGE_DECODE_SQL,
        "good_pages": GOOD_PAGES_SQL,
        "explode_results": EXPLODE_RESULTS_SQL,
        "drop_non_ascii": DROP_NON_ASCII_SQL,
        "replace_commas": REPLACE_COMMAS_SQL,
        "flatten_newlines": FLATTEN_NEWLINES_SQL,
        "strip_html": STRIP_HTML_SQL,
        "flatten_listing": FLATTEN_LISTING_SQL,
        "ingest_listings": INGEST_LISTINGS_SQL,
        "streaming_ingest_listings": INGEST_LISTINGS_SQL,
        "ingest_listings_carry_forward": INGEST_LISTINGS_CARRY_FORWARD_SQL,
        "listing_csv_sink": LISTING_CSV_SCAN_SQL,
        "listing_csv_scan": LISTING_CSV_SCAN_SQL,
        "listing_typed_scan": LISTING_TYPED_SCAN_SQL,
        "crawl_resume_points": CRAWL_RESUME_POINTS_SQL,
        "crawl_outcomes": CRAWL_OUTCOMES_SQL,
        "serving_index_build": SERVING_INDEX_BUILD_SQL,
        "pages_to_serving_index": PAGES_TO_SERVING_INDEX_SQL,
        "city_index_upsert": CITY_INDEX_UPSERT_SQL,
        "lookup_misses": LOOKUP_MISSES_SQL,
        "request_volume": REQUEST_VOLUME_SQL,
        "page_retries": PAGE_RETRIES_SQL,
        "stale_city_lines": STALE_CITY_LINES_SQL,
        "weekly_topic_impressions": WEEKLY_TOPIC_IMPRESSIONS_SQL,
    }
