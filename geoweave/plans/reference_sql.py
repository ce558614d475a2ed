"""DuckDB statements that state what each query returns, written independently of the Spark plans.

They read the same tables (registered as views under their names) and are
shaped differently from the Spark code: every candidate row first, then
``row_number()`` to pick winners, so that one mistake is not made twice.
Regular expressions are RE2 (no look-around), so whole-word tests consume
their neighbours and the keep-commas split goes through a placeholder.
"""

from __future__ import annotations

# Word characters and white space as Python defines them.
NW = r"[^\p{L}\p{N}_]"
SP = r"[\p{Z}\t-\r\x1c-\x1f\x85]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SP}+|{SP}+$', '', 'g')"


TIER_ORDER = """tier_order(tier, dictionary, rnk) AS (VALUES
  (1, 'country_mapping', 1), (1, 'state_mapping', 2), (1, 'city_mapping_overall', 3),
  (2, 'state_country_mapping', 1), (2, 'district_country_mapping', 2), (2, 'district_state_mapping', 3),
  (2, 'city_country_mapping', 4), (2, 'city_state_mapping', 5), (2, 'city_admin2_mapping', 6),
  (3, 'district_state_country_mapping', 1), (3, 'city_state_country_mapping', 2))"""

SPAN_ORDER = """span_order(dictionary, rnk) AS (VALUES
  ('city_admin2_mapping', 1), ('city_state_mapping', 2), ('city_state_country_mapping', 3),
  ('city_country_mapping', 4), ('city_mapping_overall', 5), ('district_state_mapping', 6),
  ('district_state_country_mapping', 7), ('district_country_mapping', 8), ('state_mapping', 9),
  ('state_country_mapping', 10), ('country_mapping', 11), ('cityAlias2city', 12), ('cityAlias2city_clean', 13))"""

FOLDED = """folded AS (
  SELECT dictionary, ord, name, mapped_data FROM (
    SELECT dictionary, ord, lower(name) AS name, mapped_data,
           row_number() OVER (PARTITION BY dictionary, lower(name) ORDER BY ord) AS rn
    FROM gazetteer) WHERE rn = 1)"""

TERMS = f"""terms AS (
  SELECT DISTINCT {_strip('line')} AS term FROM country_filter WHERE {_strip('line')} <> '')"""

WORD_CHAR = r"[\p{L}\p{N}_]"


def _whole_word(text: str, term: str) -> str:
    """True when ``term`` occurs in ``text`` with no word character right before or after it."""
    n = f"len({term})"
    at = (
        f"substr({text}, i, {n}) = {term}"
        f" AND (i = 1 OR NOT regexp_matches(substr({text}, i - 1, 1), '{WORD_CHAR}'))"
        f" AND (i + {n} > len({text}) OR NOT regexp_matches(substr({text}, i + {n}, 1), '{WORD_CHAR}'))"
    )
    return (
        f"coalesce(CASE WHEN contains({text}, {term}) THEN "
        f"len(list_filter(range(1, len({text}) - {n} + 2), lambda i: {at})) > 0 END, false)"
    )


KEPT_WORDS = f"""kept_words AS (
  SELECT DISTINCT g.dictionary, g.ord, g.name, g.mapped_data
  FROM gazetteer g, terms t
  WHERE {_whole_word('g.name', 't.term')} OR {_whole_word('g.mapped_data', 't.term')})"""

PREPARED = """prepared AS (
  SELECT dictionary, ord, name, mapped_data FROM (
    SELECT dictionary, ord, lower(name) AS name, mapped_data,
           row_number() OVER (PARTITION BY dictionary, lower(name) ORDER BY ord) AS rn
    FROM kept_words WHERE NOT contains(dictionary, 'Alias')) WHERE rn = 1)"""

ALIASES = """alias_rows AS (
  SELECT 'cityAlias2city' AS dictionary, ord, city_alias AS name, city AS mapped_data FROM city_aliases WHERE city_alias IS NOT NULL
  UNION ALL
  SELECT 'cityAlias2city_clean', ord, city_alias_clean, city FROM city_aliases WHERE city_alias_clean IS NOT NULL)"""

LOCS = "locs AS (SELECT DISTINCT user_location FROM msgs)"
LOC_TEXT = "coalesce(user_location, 'None')"


def _keep_commas_split(expr: str) -> str:
    """Pieces of ``expr`` split only at commas not followed by a space (via a placeholder)."""
    return f"list_transform(string_split(replace({expr}, ', ', chr(1)), ','), lambda q: replace(q, chr(1), ', '))"


def _parts(loc_table: str, out: str) -> str:
    """CTE ``{out}_parts``: the lowercase comma parts of each location, abbreviations expanded."""
    part = _strip("p")
    return f"""{out}_parts AS (
  SELECT user_location,
         list_transform(string_split(lower(regexp_replace(coalesce(user_location, 'None'), '{NW}+,', ' ', 'g')), ','),
                        lambda p: CASE WHEN {part} = 'usa' THEN 'united states' WHEN {part} = 'uk' THEN 'united kingdom' ELSE {part} END) AS parts
  FROM {loc_table})"""


def _hier(dicts: str, loc_table: str = "locs", out: str = "hier") -> str:
    """CTEs resolving ``loc_table.user_location`` by comma hierarchy against table ``dicts``."""
    return f"""{_parts(loc_table, out)},
{out}_probes AS (
  SELECT user_location, k, array_to_string(list_slice(parts, len(parts) - k + 1, len(parts)), ' ') AS probe
  FROM {out}_parts, (VALUES (1), (2), (3)) v(k) WHERE k <= len(parts) AND len(parts) <= 3),
{out}_hits AS (
  SELECT p.user_location, d.mapped_data,
         row_number() OVER (PARTITION BY p.user_location ORDER BY p.k DESC, t.rnk, d.ord DESC) AS rn
  FROM {out}_probes p JOIN {dicts} d ON d.name = p.probe JOIN tier_order t ON t.dictionary = d.dictionary AND t.tier = p.k),
{out} AS (
  SELECT l.user_location, h.mapped_data AS payload
  FROM {loc_table} l LEFT JOIN {out}_hits h ON h.user_location IS NOT DISTINCT FROM l.user_location AND h.rn = 1)"""


def _tokens0(text: str) -> str:
    return f"list_filter(string_split(regexp_replace({text}, '{NW}+', ' ', 'g'), ' '), lambda x: x <> '')"


def _tokens1(text: str) -> str:
    low = f"lower(regexp_replace({text}, '{NW}+', ' ', 'g'))"
    for name in ("South Africa", "Nigeria", "Kenya", "Ghana", "Uganda"):
        low = f"replace({low}, '{name.lower()}', '{name}')"
    return f"list_filter(string_split({low}, ' '), lambda x: x <> '')"


SPANS = f"""toks AS (
  SELECT user_location, 0 AS pass, {_tokens0("coalesce(user_location, 'None')")} AS tokens FROM locs
  UNION ALL
  SELECT user_location, 1, {_tokens1("coalesce(user_location, 'None')")} FROM locs),
spans AS (
  SELECT t.user_location, t.pass, s.s AS start_pos, e.e AS end_pos,
         array_to_string(list_slice(t.tokens, s.s + 1, e.e), ' ') AS span
  FROM toks t, range(0, len(t.tokens)) s(s), range(s.s + 1, len(t.tokens) + 1) e(e))"""


def _span_resolve(source: str) -> str:
    return f"""lex AS (
  SELECT name, mapped_data, rnk FROM (
    SELECT g.name, g.mapped_data, o.rnk, row_number() OVER (PARTITION BY g.dictionary, g.name ORDER BY g.ord DESC) AS rn
    FROM {source} g JOIN span_order o USING (dictionary) WHERE g.name IS NOT NULL) WHERE rn = 1),
cands AS (
  SELECT s.user_location, l.mapped_data,
         row_number() OVER (PARTITION BY s.user_location ORDER BY l.rnk, s.pass, s.end_pos DESC, s.start_pos) AS rn
  FROM spans s JOIN lex l ON l.name = s.span),
resolved AS (
  SELECT d.user_location, c.mapped_data AS payload
  FROM locs d LEFT JOIN cands c ON c.user_location IS NOT DISTINCT FROM d.user_location AND c.rn = 1)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


MSG_COLS = "message_id, user_id, created_at, period, lang, client, message, user_location, ingested_at"
PLACE = "state_abbreviation, " + ", ".join(
    f"string_split(state_abbreviation, ',')[{i + 1}] AS {c}"
    for i, c in enumerate(("user_city", "user_admin2", "user_admin1", "user_country"))
)

LATEST = """latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY ingested_at DESC) AS rn FROM msgs) WHERE rn = 1)"""

CURRENT = _with(
    TIER_ORDER, TERMS, KEPT_WORDS, PREPARED, LATEST,
    "latest_locs AS (SELECT DISTINCT user_location FROM latest)",
    _hier("prepared", "latest_locs", "hier"),
    f"""current AS (
  SELECT {MSG_COLS}, {PLACE} FROM (
    SELECT m.*, h.payload AS state_abbreviation FROM latest m JOIN hier h ON h.user_location IS NOT DISTINCT FROM m.user_location)
  WHERE state_abbreviation IS NOT NULL)""",
)


def _month(ts: str) -> str:
    return f"strftime({ts} AT TIME ZONE 'UTC', '%Y_%m')"


def _mapped_month(period_filter: str) -> str:
    return _with(
        TIER_ORDER, TERMS, KEPT_WORDS, PREPARED,
        f"month_msgs AS (SELECT * FROM msgs WHERE {period_filter})",
        "month_locs AS (SELECT DISTINCT user_location FROM month_msgs)",
        _hier("prepared", "month_locs", "hier"),
    ) + f"""SELECT {MSG_COLS}, {PLACE} FROM (
  SELECT m.*, h.payload AS state_abbreviation FROM month_msgs m JOIN hier h ON h.user_location IS NOT DISTINCT FROM m.user_location)
WHERE state_abbreviation IS NOT NULL"""


BY_QUERY: dict[str, str] = {
    "fold_keys": _with(FOLDED) + "SELECT * FROM folded",
    "unique_keys": """SELECT dictionary, ord, name, mapped_data FROM (
  SELECT *, row_number() OVER (PARTITION BY dictionary, name ORDER BY ord DESC) AS rn FROM gazetteer) WHERE rn = 1""",
    "read_allowlist": _with(TERMS) + "SELECT term FROM terms",
    "filter_gazetteer_words": _with(TERMS, KEPT_WORDS) + "SELECT * FROM kept_words",
    "filter_gazetteer_exact": _with(TERMS)
    + f"""SELECT g.* FROM gazetteer g
WHERE {_keep_commas_split('g.mapped_data')}[4] IN (SELECT term FROM terms)""",
    "allowlist_overmatch": _with(TERMS, KEPT_WORDS)
    + f"""SELECT * FROM kept_words k
WHERE NOT (coalesce({_keep_commas_split('k.mapped_data')}[4] IN (SELECT term FROM terms), false))""",
    "prepare_gazetteer": _with(TERMS, KEPT_WORDS, PREPARED) + "SELECT * FROM prepared",
    "read_aliases": _with(ALIASES) + "SELECT * FROM alias_rows",
    "exclude_alias_dictionaries": _with(ALIASES)
    + "SELECT * FROM (SELECT dictionary, ord, name, mapped_data FROM gazetteer UNION ALL SELECT * FROM alias_rows) WHERE NOT contains(dictionary, 'Alias')",
    "read_gazetteer_named": "SELECT * FROM gazetteer WHERE dictionary IN ('country_mapping', 'state_mapping', 'state_country_mapping')",
    "expand_place": """SELECT mapped_data, p[1] AS user_city, p[2] AS user_admin2, p[3] AS user_admin1, p[4] AS user_country
FROM (SELECT mapped_data, string_split(mapped_data, ',') AS p FROM (SELECT DISTINCT mapped_data FROM gazetteer WHERE mapped_data IS NOT NULL))""",
    "expand_place_keep_commas": f"""SELECT mapped_data, p[1] AS user_city, p[2] AS user_admin2, p[3] AS user_admin1, p[4] AS user_country
FROM (SELECT mapped_data, {_keep_commas_split('mapped_data')} AS p FROM (SELECT DISTINCT mapped_data FROM gazetteer WHERE mapped_data IS NOT NULL))""",
    "payload_field_shift": f"""SELECT mapped_data, CAST(len(string_split(mapped_data, ',')) AS INTEGER) AS pieces,
       string_split(mapped_data, ',')[4] AS country_plain, {_keep_commas_split('mapped_data')}[4] AS country_fixed
FROM (SELECT DISTINCT mapped_data FROM gazetteer WHERE mapped_data IS NOT NULL)
WHERE len(string_split(mapped_data, ',')) > 4""",
    "dictionary_key_collisions": """SELECT dictionary, lower(name) AS name, count(*) AS rows, count(DISTINCT mapped_data) AS payloads,
       (arg_min({'m': mapped_data}, ord)).m AS first_payload, (arg_max({'m': mapped_data}, ord)).m AS last_payload
FROM gazetteer WHERE name IS NOT NULL GROUP BY dictionary, lower(name) HAVING count(DISTINCT mapped_data) >= 2""",
    "lookup_priority_tiers": _with(TIER_ORDER, FOLDED)
    + """SELECT CAST(tier AS INTEGER) AS tier, name, dictionary, mapped_data AS payload FROM (
  SELECT t.tier, f.name, f.dictionary, f.mapped_data, row_number() OVER (PARTITION BY t.tier, f.name ORDER BY t.rnk, f.ord DESC) AS rn
  FROM folded f JOIN tier_order t USING (dictionary) WHERE f.name IS NOT NULL) WHERE rn = 1""",
    "cross_dictionary_keys": _with(TIER_ORDER, FOLDED)
    + """SELECT CAST(tier AS INTEGER) AS tier, name, list(dictionary ORDER BY rnk) AS dictionaries,
       arg_min(dictionary, rnk) AS winner, (list(mapped_data ORDER BY rnk))[1] AS payload
FROM folded f JOIN tier_order t USING (dictionary) WHERE f.name IS NOT NULL
GROUP BY tier, name HAVING count(*) >= 2""",
    "unreachable_keys": _with(FOLDED)
    + f"""SELECT dictionary, ord, name, reason FROM folded, (VALUES ('null'), ('empty'), ('comma'), ('padded'), ('case')) r(reason)
WHERE (reason = 'null' AND name IS NULL) OR (reason = 'empty' AND name = '') OR (reason = 'comma' AND contains(name, ','))
   OR (reason = 'padded' AND regexp_matches(name, '^{SP}|{SP}$')) OR (reason = 'case' AND name <> lower(name))""",
    "longest_key_words": f"""SELECT dictionary, CAST(coalesce(max(CASE WHEN name IS NOT NULL THEN len({_tokens0('name')}) END), 0) AS INTEGER) AS max_words,
       count(name) AS keys FROM gazetteer GROUP BY dictionary""",
    "gazetteer_shrinkage": _with(FOLDED, TERMS, KEPT_WORDS, PREPARED)
    + """SELECT r.dictionary, r.raw_rows, coalesce(f.n, 0) AS folded_rows, coalesce(p.n, 0) AS prepared_rows,
       coalesce(f.n, 0) / r.raw_rows AS folded_ratio
FROM (SELECT dictionary, count(*) AS raw_rows FROM gazetteer GROUP BY dictionary) r
LEFT JOIN (SELECT dictionary, count(*) AS n FROM folded GROUP BY dictionary) f USING (dictionary)
LEFT JOIN (SELECT dictionary, count(*) AS n FROM prepared GROUP BY dictionary) p USING (dictionary)""",
    "location_parts": _with(LOCS, _parts("locs", "loc"))
    + "SELECT user_location, parts, CAST(len(parts) AS INTEGER) AS n_parts FROM loc_parts",
    "suffix_keys": _with(LOCS, _parts("locs", "loc"))
    + """SELECT user_location,
  CASE WHEN len(parts) BETWEEN 1 AND 3 THEN array_to_string(list_slice(parts, len(parts), len(parts)), ' ') END AS key_1,
  CASE WHEN len(parts) BETWEEN 2 AND 3 THEN array_to_string(list_slice(parts, len(parts) - 1, len(parts)), ' ') END AS key_2,
  CASE WHEN len(parts) = 3 THEN array_to_string(parts, ' ') END AS key_3
FROM loc_parts""",
    "word_tokens": _with(LOCS) + f"SELECT user_location, {_tokens0(LOC_TEXT)} AS tokens FROM locs",
    "recased_tokens": _with(LOCS) + f"SELECT user_location, {_tokens1(LOC_TEXT)} AS tokens FROM locs",
    "token_spans": _with(LOCS, SPANS)
    + 'SELECT user_location, CAST(pass AS INTEGER) AS pass, CAST(start_pos AS INTEGER) AS start, CAST(end_pos AS INTEGER) AS "end", span FROM spans',
    "location_frequency": "SELECT user_location, count(*) AS rows, count(DISTINCT user_id) AS users FROM msgs GROUP BY user_location",
    "resolve_hierarchical": _with(TIER_ORDER, FOLDED, LOCS, _hier("folded")) + "SELECT user_location, payload FROM hier",
    "lookup_exact_country": _with(LOCS)
    + """SELECT l.user_location, c.mapped_data AS payload FROM locs l LEFT JOIN (
  SELECT name, mapped_data FROM (
    SELECT name, mapped_data, row_number() OVER (PARTITION BY name ORDER BY ord DESC) AS rn
    FROM gazetteer WHERE dictionary = 'country_mapping' AND name IS NOT NULL) WHERE rn = 1) c ON c.name = l.user_location
WHERE l.user_location IS NOT NULL""",
    "attach_match_hierarchical": _with(TIER_ORDER, FOLDED, LOCS, _hier("folded"))
    + f"SELECT {MSG_COLS.replace('user_location', 'm.user_location')}, h.payload AS state_abbreviation FROM msgs m JOIN hier h ON h.user_location IS NOT DISTINCT FROM m.user_location",
    "unresolved_messages": _with(TIER_ORDER, FOLDED, LOCS, _hier("folded"))
    + f"SELECT {MSG_COLS.replace('user_location', 'm.user_location')} FROM msgs m JOIN hier h ON h.user_location IS NOT DISTINCT FROM m.user_location WHERE h.payload IS NULL",
    "top_unresolved_locations": _with(TIER_ORDER, FOLDED, LOCS, _hier("folded"))
    + """SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, m.user_location) AS INTEGER) AS rank, m.user_location,
         count(*) AS rows, count(DISTINCT m.user_id) AS users
  FROM msgs m JOIN hier h ON h.user_location = m.user_location WHERE h.payload IS NULL
  GROUP BY m.user_location) WHERE rank <= 100""",
    "resolve_spans": _with(SPAN_ORDER, LOCS, SPANS, _span_resolve("gazetteer")) + "SELECT user_location, payload FROM resolved",
    "resolve_with_aliases": _with(SPAN_ORDER, ALIASES, LOCS, SPANS, _span_resolve(
        "(SELECT dictionary, ord, name, mapped_data FROM gazetteer UNION ALL SELECT * FROM alias_rows)"
    ))
    + "SELECT user_location, payload FROM resolved",
    "geotag_month_hierarchical": _mapped_month("period = '2020_12'"),
    "geotag_periods": _mapped_month("period BETWEEN '2020_12' AND '2022_11'"),
    "upsert_mapped_messages": CURRENT + "SELECT * FROM current",
    "country_counts_by_period": CURRENT
    + f"SELECT {_month('created_at')} AS month, user_country, count(*) AS messages, count(DISTINCT user_id) AS users FROM current GROUP BY ALL",
    "state_counts_by_period": CURRENT
    + f"SELECT {_month('created_at')} AS month, user_country, user_admin1, count(*) AS messages, count(DISTINCT user_id) AS users FROM current GROUP BY ALL",
    "distinct_users_by_country": CURRENT
    + "SELECT user_country, count(DISTINCT user_id) AS users, count(*) AS messages FROM current GROUP BY ALL",
    "daily_country_counts": CURRENT
    + "SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, user_country, count(*) AS messages FROM current GROUP BY ALL",
    "top_cities_by_country": CURRENT
    + """SELECT user_country, rank, user_city, messages FROM (
  SELECT user_country, user_city, count(*) AS messages,
         CAST(row_number() OVER (PARTITION BY user_country ORDER BY count(*) DESC, user_city) AS INTEGER) AS rank
  FROM current WHERE user_city IS NOT NULL AND user_city <> '' AND user_country IS NOT NULL
  GROUP BY user_country, user_city) WHERE rank <= 10""",
    "user_home_location": CURRENT
    + """SELECT user_id, state_abbreviation AS home, n AS home_messages, total AS messages FROM (
  SELECT user_id, state_abbreviation, count(*) AS n, sum(count(*)) OVER (PARTITION BY user_id) AS total,
         row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, max(created_at) DESC, state_abbreviation) AS rn
  FROM current GROUP BY user_id, state_abbreviation) WHERE rn = 1""",
    "resolution_rate_by_period": _with(TIER_ORDER, TERMS, KEPT_WORDS, PREPARED, LOCS, _hier("prepared"))
    + """SELECT period, count(*) AS rows, count(h.payload) AS resolved, count(h.payload) / count(*) AS rate
FROM msgs m JOIN hier h ON h.user_location IS NOT DISTINCT FROM m.user_location GROUP BY period""",
    "late_messages": f"""SELECT message_id, user_id, created_at, period, ingested_at,
  CAST((CAST(substr(period, 1, 4) AS INTEGER) * 12 + CAST(substr(period, 6, 2) AS INTEGER))
     - (year(created_at AT TIME ZONE 'UTC') * 12 + month(created_at AT TIME ZONE 'UTC')) AS INTEGER) AS months_late
FROM msgs WHERE period <> {_month('created_at')}""",
    "repeated_messages": """SELECT period, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM msgs d WHERE d.period = m.period)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM msgs d WHERE d.period = m.period)) AS repeats,
       count(DISTINCT message_id) AS messages
FROM msgs m GROUP BY period""",
    "message_versions": """SELECT message_id, count(*) AS versions, min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested,
       count(DISTINCT coalesce(user_location, chr(0) || 'null')) > 1 AS location_changed
FROM (SELECT DISTINCT * FROM msgs) GROUP BY message_id HAVING count(*) >= 2""",
}


# --- span jobs, alias chain, agreement, backfill, resume -----------------------------------------

RAW_WITH_ALIASES = "(SELECT dictionary, ord, name, mapped_data FROM gazetteer UNION ALL SELECT * FROM alias_rows)"
KEPT_WITH_ALIASES = "(SELECT dictionary, ord, name, mapped_data FROM kept_words UNION ALL SELECT * FROM alias_rows)"


def _alias_lex(column: str, out: str) -> str:
    return f"""{out} AS (
  SELECT name, city FROM (
    SELECT {column} AS name, city, row_number() OVER (PARTITION BY {column} ORDER BY ord DESC) AS rn
    FROM city_aliases WHERE {column} IS NOT NULL) WHERE rn = 1)"""


def _alias_pick(lex: str, out: str) -> str:
    return f"""{out} AS (
  SELECT user_location, city FROM (
    SELECT s.user_location, a.city, row_number() OVER (PARTITION BY s.user_location ORDER BY s.end_pos, s.start_pos DESC) AS rn
    FROM spans s JOIN {lex} a ON a.name = s.span WHERE s.pass = 0) WHERE rn = 1)"""


CITY_CHAIN = f"""city_lex AS (
  SELECT name, mapped_data FROM (
    SELECT name, mapped_data, row_number() OVER (PARTITION BY name ORDER BY ord DESC) AS rn
    FROM gazetteer WHERE dictionary = 'city_mapping_overall' AND name IS NOT NULL) WHERE rn = 1),
city_toks AS (SELECT DISTINCT city, {_tokens0('city')} AS tokens FROM city_aliases),
city_spans AS (
  SELECT c.city, s.s AS start_pos, e.e AS end_pos, array_to_string(list_slice(c.tokens, s.s + 1, e.e), ' ') AS span
  FROM city_toks c, range(0, len(c.tokens)) s(s), range(s.s + 1, len(c.tokens) + 1) e(e)),
city_hit AS (
  SELECT city, mapped_data FROM (
    SELECT cs.city, l.mapped_data, row_number() OVER (PARTITION BY cs.city ORDER BY cs.end_pos DESC, cs.start_pos) AS rn
    FROM city_spans cs JOIN city_lex l ON l.name = cs.span) WHERE rn = 1)"""

ALIAS_CHAIN = f"""{_alias_lex('city_alias', 'alias_raw')},
{_alias_lex('city_alias_clean', 'alias_clean')},
{_alias_pick('alias_raw', 'raw_pick')},
{_alias_pick('alias_clean', 'clean_pick')},
{CITY_CHAIN},
chained AS (
  SELECT r.user_location,
         CASE WHEN r.payload IS NOT NULL THEN r.payload
              WHEN rh.city IS NOT NULL THEN rh.mapped_data
              WHEN ch.city IS NOT NULL THEN ch.mapped_data END AS payload
  FROM resolved r
  LEFT JOIN raw_pick rp ON rp.user_location IS NOT DISTINCT FROM r.user_location
  LEFT JOIN city_hit rh ON rh.city = rp.city
  LEFT JOIN clean_pick cp ON cp.user_location IS NOT DISTINCT FROM r.user_location
  LEFT JOIN city_hit ch ON ch.city = cp.city)"""


def _mapped_rows(source: str, payloads: str) -> str:
    return f"""SELECT {MSG_COLS}, {PLACE} FROM (
  SELECT m.*, p.payload AS state_abbreviation FROM {source} m JOIN {payloads} p ON p.user_location IS NOT DISTINCT FROM m.user_location)
WHERE state_abbreviation IS NOT NULL"""


MONTH = "month_msgs AS (SELECT * FROM msgs WHERE period = '2020_12')"
MONTH_LOCS = "locs AS (SELECT DISTINCT user_location FROM month_msgs)"

BY_QUERY.update(
    {
        "resolve_alias_chain": _with(SPAN_ORDER, LOCS, SPANS, _span_resolve("gazetteer"), ALIAS_CHAIN)
        + "SELECT user_location, payload FROM chained",
        "attach_match_spans": _with(SPAN_ORDER, ALIASES, LOCS, SPANS, _span_resolve(RAW_WITH_ALIASES))
        + f"SELECT {MSG_COLS.replace('user_location', 'm.user_location')}, r.payload AS state_abbreviation "
        "FROM msgs m JOIN resolved r ON r.user_location IS NOT DISTINCT FROM m.user_location",
        "geotag_month_spans": _with(SPAN_ORDER, TERMS, KEPT_WORDS, ALIASES, MONTH, MONTH_LOCS, SPANS, _span_resolve(KEPT_WITH_ALIASES))
        + _mapped_rows("month_msgs", "resolved"),
        "geotag_month_spans_no_alias": _with(SPAN_ORDER, MONTH, MONTH_LOCS, SPANS, _span_resolve("gazetteer"))
        + _mapped_rows("month_msgs", "resolved"),
        "geotag_month_alias_chain": _with(SPAN_ORDER, MONTH, MONTH_LOCS, SPANS, _span_resolve("gazetteer"), ALIAS_CHAIN)
        + _mapped_rows("month_msgs", "chained"),
        "resolver_agreement": _with(TIER_ORDER, FOLDED, SPAN_ORDER, ALIASES, LOCS, _hier("folded"), SPANS, _span_resolve(RAW_WITH_ALIASES))
        + """, per_location AS (
  SELECT h.user_location, h.payload AS h, r.payload AS s FROM hier h JOIN resolved r ON r.user_location IS NOT DISTINCT FROM h.user_location),
categorised AS (
  SELECT user_location,
         CASE WHEN h IS NULL AND s IS NULL THEN 'both_null' WHEN s IS NULL THEN 'only_hierarchical' WHEN h IS NULL THEN 'only_spans'
              WHEN h = s THEN 'same'
              WHEN string_split(h, ',')[4] IS NOT NULL AND string_split(h, ',')[4] = string_split(s, ',')[4] THEN 'same_country'
              ELSE 'different' END AS category
  FROM per_location)
SELECT category, count(DISTINCT coalesce(c.user_location, chr(0))) AS locations, count(*) AS rows
FROM categorised c JOIN msgs m ON m.user_location IS NOT DISTINCT FROM c.user_location GROUP BY category""",
        "export_mapped_periods": BY_QUERY["geotag_periods"],
        "write_mapped_roundtrip": BY_QUERY["geotag_month_hierarchical"],
        "write_gazetteer_roundtrip": BY_QUERY["prepare_gazetteer"],
        "resume_pending_periods": _with(
            TIER_ORDER, TERMS, KEPT_WORDS, PREPARED,
            """done AS (
  SELECT period FROM (SELECT period, status, row_number() OVER (PARTITION BY period ORDER BY run_id DESC) AS rn FROM mapping_runs)
  WHERE rn = 1 AND status = 'succeeded')""",
            "pending_msgs AS (SELECT * FROM msgs WHERE period NOT IN (SELECT period FROM done))",
            "locs AS (SELECT DISTINCT user_location FROM pending_msgs)",
            _hier("prepared"),
        )
        + _mapped_rows("pending_msgs", "hier"),
        "backfill_user_location": CURRENT
        + """, homes AS (
  SELECT user_id, state_abbreviation AS home FROM (
    SELECT user_id, state_abbreviation,
           row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, max(created_at) DESC, state_abbreviation) AS rn
    FROM current GROUP BY user_id, state_abbreviation) WHERE rn = 1),
own AS (
  SELECT l.message_id, l.user_id, h.payload FROM latest l JOIN hier h ON h.user_location IS NOT DISTINCT FROM l.user_location)
SELECT o.message_id, o.user_id, coalesce(o.payload, hm.home) AS payload,
       CASE WHEN o.payload IS NOT NULL THEN 'own' ELSE 'user' END AS source
FROM own o LEFT JOIN homes hm ON hm.user_id = o.user_id
WHERE o.payload IS NOT NULL OR hm.home IS NOT NULL""",
    }
)


BY_QUERY["resolution_by_dictionary"] = _with(TIER_ORDER, TERMS, KEPT_WORDS, PREPARED, LOCS, _hier("prepared")) + """, answer AS (
  SELECT user_location, CAST(k AS INTEGER) AS tier, dictionary FROM (
    SELECT p.user_location, p.k, d.dictionary,
           row_number() OVER (PARTITION BY p.user_location ORDER BY p.k DESC, t.rnk, d.ord DESC) AS rn
    FROM hier_probes p JOIN prepared d ON d.name = p.probe JOIN tier_order t ON t.dictionary = d.dictionary AND t.tier = p.k)
  WHERE rn = 1)
SELECT m.period, a.tier, a.dictionary, count(*) AS rows
FROM msgs m LEFT JOIN answer a ON a.user_location IS NOT DISTINCT FROM m.user_location GROUP BY ALL"""

BY_QUERY["allowlist_misplacements"] = f"""WITH mapped AS ({BY_QUERY["upsert_mapped_messages"]}),
whole AS ({BY_QUERY["resolve_hierarchical"]})
SELECT m.user_location, m.user_country, string_split(w.payload, ',')[4] AS full_country,
       count(*) AS messages, count(DISTINCT m.user_id) AS users
FROM mapped m JOIN whole w ON w.user_location IS NOT DISTINCT FROM m.user_location
WHERE m.user_country IS DISTINCT FROM string_split(w.payload, ',')[4] GROUP BY ALL"""
