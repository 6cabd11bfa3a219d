"""DuckDB SQL restating what the jobs return, over views named after the tables
(``ratings``, ``movies``, ``movie_lines``, ``rating_lines``, ``rating_feed``),
with the connection's time zone set to UTC.
The statements sort nothing and sample nothing; tests compare each job's rows
with its statement's rows. Holdouts are written here the plain way -- a window
over each stratum -- which is fine for a test and is what the Spark jobs avoid.
"""

# Release year: the 5th-last to 2nd-last characters when they are four digits.
RELEASE_YEAR = (
    "CASE WHEN length(title) >= 5 AND regexp_full_match(substr(title, length(title) - 4, 4), '[0-9]{4}') "
    "THEN CAST(substr(title, length(title) - 4, 4) AS INTEGER) END"
)
# Calendar month of epoch seconds in UTC.
RATING_MONTH = "month(make_timestamp(rated_at * 1000000))"

JOINED = """joined AS (
  SELECT r.user_id, r.item_id, r.rating, r.rated_at, m.title, m.genres
  FROM ratings r LEFT JOIN movies m ON r.item_id = m.item_id
)"""

HOLDOUT = """{name}_q AS (
  SELECT quantile_cont(rating, 0.0) AS q0, quantile_cont(rating, 0.25) AS q1,
         quantile_cont(rating, 0.5) AS q2, quantile_cont(rating, 0.75) AS q3
  FROM {src}
), {name}_s AS (
  SELECT x.*,
    (CASE WHEN q.q1 > q.q0 AND x.rating > q.q1 THEN 1 ELSE 0 END
     + CASE WHEN q.q2 > q.q1 AND x.rating > q.q2 THEN 1 ELSE 0 END
     + CASE WHEN q.q3 > q.q2 AND x.rating > q.q3 THEN 1 ELSE 0 END) AS stratum,
    md5(concat_ws(':', '{seed}', CAST(x.user_id AS VARCHAR), CAST(x.item_id AS VARCHAR),
                  CAST(x.rated_at AS VARCHAR))) AS h
  FROM {src} x CROSS JOIN {name}_q q
), {name}_flags AS (
  SELECT * EXCLUDE (rn, sn), rn <= ceil(sn * CAST({p} AS DOUBLE)) AS held
  FROM (
    SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h, rating) AS rn,
              count(*) OVER (PARTITION BY stratum) AS sn
    FROM {name}_s
  )
)"""

COLS = "user_id, item_id, rating, rated_at, title, genres"

OUTER = (
    JOINED
    + ",\n"
    + HOLDOUT.format(name="o", src="joined", seed=1, p=0.1)
    + f""",
o_kept AS (SELECT * FROM o_flags WHERE NOT held),
outer_split AS (
  SELECT {COLS},
    CASE WHEN held AND item_id IN (SELECT item_id FROM o_kept) AND user_id IN (SELECT user_id FROM o_kept)
         THEN 'validation' ELSE 'development' END AS split
  FROM o_flags
),
development AS (SELECT {COLS} FROM outer_split WHERE split = 'development'),
validation AS (SELECT {COLS} FROM outer_split WHERE split = 'validation')"""
)

INNER = (
    OUTER
    + ",\n"
    + HOLDOUT.format(name="i", src="development", seed=2, p=0.2)
    + f""",
train AS (SELECT {COLS} FROM i_flags WHERE NOT held),
test AS (
  SELECT {COLS} FROM i_flags
  WHERE held AND item_id IN (SELECT item_id FROM train) AND user_id IN (SELECT user_id FROM train)
)"""
)


def _features(name: str, src: str) -> str:
    return f"{name} AS (SELECT *, {RELEASE_YEAR} AS release_year, {RATING_MONTH} AS rating_month FROM {src})"


# Effect stages in order: (factor, key column).
STAGES = (("item", "item_id"), ("user", "user_id"), ("genres", "genres"), ("year", "release_year"), ("month", "rating_month"))


def _effects(fit: str, penalty: str, prefix: str = "e", mean: str | None = None,
             stages=None, fits: dict | None = None, skip: dict | None = None) -> str:
    """CTEs ``<prefix>_mu`` and ``<prefix>_<factor>`` (k, b, n) fit on ``fit``.

    ``mean`` replaces the fit table's mean; ``fits[name]`` fits one stage on
    another table; ``skip[name]`` lists earlier factors left out of that
    stage's residual."""
    stages = stages or STAGES
    fits = fits or {}
    skip = skip or {}
    mu = mean or f"(SELECT avg(rating) FROM {fit})"
    parts = [f"{prefix}_mu AS (SELECT {mu} AS mu, (SELECT count(*) FROM {fit}) AS n)"]
    for j, (name, key) in enumerate(stages):
        earlier = [(n, k) for n, k in stages[:j] if n not in skip.get(name, ())]
        joins = "".join(
            f" LEFT JOIN {prefix}_{n} {n[0]}{n[1]} ON t.{k} IS NOT DISTINCT FROM {n[0]}{n[1]}.k" for n, k in earlier
        )
        residual = "t.rating - (SELECT mu FROM " + prefix + "_mu)" + "".join(f" - {n[0]}{n[1]}.b" for n, _ in earlier)
        parts.append(
            f"{prefix}_{name} AS (SELECT t.{key} AS k, sum({residual}) / (count(*) + CAST({penalty} AS DOUBLE)) AS b, "
            f"count(*) AS n FROM {fits.get(name, fit)} t{joins} GROUP BY t.{key})"
        )
    return ",\n".join(parts)


def _predict(src: str, prefix: str = "e", upto: int = 5, stages=None) -> str:
    """SELECT of ``src`` rows with ``pred`` = mu plus the first ``upto`` effects."""
    stages = (stages or STAGES)[:upto]
    joins = "".join(
        f" LEFT JOIN {prefix}_{n} {n[0]}{n[1]} ON s.{k} IS NOT DISTINCT FROM {n[0]}{n[1]}.k" for n, k in stages
    )
    pred = f"(SELECT mu FROM {prefix}_mu)" + "".join(f" + {n[0]}{n[1]}.b" for n, _ in stages)
    return f"SELECT s.*, {pred} AS pred FROM {src} s{joins}"


def _rmse(pred: str = "pred") -> str:
    return f"CASE WHEN count(*) FILTER (WHERE {pred} IS NULL) = 0 THEN sqrt(avg((rating - {pred}) * (rating - {pred}))) END"


def _clamp(x: str) -> str:
    return f"CASE WHEN {x} > 5 THEN 5.0 WHEN {x} < 0.5 THEN 0.5 ELSE {x} END"


def _score(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} >= 0.9 THEN '5 points' WHEN {x} >= 0.8655 THEN '10 points' "
        f"WHEN {x} >= 0.865 THEN '15 points' WHEN {x} >= 0.8649 THEN '20 points' ELSE '25 points' END"
    )


def _position(key: str) -> str:
    return f"row_number() OVER (ORDER BY n DESC, {key} ASC NULLS LAST)"


ENRICH_RATINGS = f"WITH {JOINED} SELECT * FROM joined"

RATING_FEATURES = f"WITH {JOINED} SELECT *, {RELEASE_YEAR} AS release_year, {RATING_MONTH} AS rating_month FROM joined"

STRATIFIED_HOLDOUT_FLAGS = (
    "WITH " + HOLDOUT.format(name="o", src="ratings", seed=1, p=0.1)
    + " SELECT user_id, item_id, rating, rated_at, CAST(stratum AS INTEGER) AS stratum, held FROM o_flags"
)

PREPARE_HOLDOUT = f"WITH {OUTER} SELECT * FROM outer_split"

UNCOVERED_HOLDOUT_ROWS = f"""WITH {OUTER}
SELECT {COLS},
  CASE WHEN item_id NOT IN (SELECT item_id FROM o_kept) AND user_id NOT IN (SELECT user_id FROM o_kept) THEN 'both'
       WHEN item_id NOT IN (SELECT item_id FROM o_kept) THEN 'item' ELSE 'user' END AS reason
FROM o_flags
WHERE held AND (item_id NOT IN (SELECT item_id FROM o_kept) OR user_id NOT IN (SELECT user_id FROM o_kept))"""

TRAIN_TEST_SPLIT = f"WITH {INNER} SELECT *, 'train' AS split FROM train UNION ALL SELECT *, 'test' FROM test"

SPLIT_SUMMARY = f"""WITH {INNER},
sets AS (
  SELECT 'development' AS split, * FROM development UNION ALL SELECT 'validation', * FROM validation
  UNION ALL SELECT 'train', * FROM train UNION ALL SELECT 'test', * FROM test
)
SELECT split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       avg(rating) AS mean_rating
FROM sets GROUP BY split"""

EFFECT_ROWS = """SELECT '{name}' AS factor, CAST(k AS VARCHAR) AS level, b AS effect, n FROM {prefix}_{name}"""


def _effect_rows(prefix: str) -> str:
    rows = " UNION ALL ".join(EFFECT_ROWS.format(name=n, prefix=prefix) for n, _ in STAGES)
    return rows + f" UNION ALL SELECT 'mean', NULL, mu, n FROM {prefix}_mu"


EFFECT_TABLES = f"WITH {INNER},\n{_features('ftrain', 'train')},\n{_effects('ftrain', '0')}\n{_effect_rows('e')}"

LADDER_METHODS = (
    "Average rating",
    "Movie effects",
    "Movie + User effects",
    "Movie + User + Genre effects",
    "Movie + User + Genre + Year effects",
    "Movie + User + Genre + Year + Month effects",
)

MODEL_LADDER = (
    f"WITH {INNER},\n{_features('ftrain', 'train')},\n{_features('ftest', 'test')},\n{_effects('ftrain', '0')}\n"
    + " UNION ALL ".join(
        f"SELECT CAST({k + 1} AS INTEGER) AS step, '{m}' AS method, {_rmse()} AS rmse, count(*) AS n_rows, "
        f"count(*) FILTER (WHERE pred IS NULL) AS n_missing FROM ({_predict('ftest', 'e', k)})"
        for k, m in enumerate(LADDER_METHODS)
    )
)

GRID = "SELECT CAST(i AS DOUBLE) * 0.25 AS penalty, i AS position FROM range(41) t(i)"


def _grid_effects(fit: str) -> str:
    """Effects per (penalty, level) for the whole grid: CTEs g_<factor>(penalty, k, b)."""
    parts = [f"grid AS ({GRID})", f"g_mu AS (SELECT avg(rating) AS mu FROM {fit})"]
    for j, (name, key) in enumerate(STAGES):
        joins = "".join(
            f" LEFT JOIN g_{n} {n[0]}{n[1]} ON {n[0]}{n[1]}.penalty = g.penalty AND t.{k} IS NOT DISTINCT FROM {n[0]}{n[1]}.k"
            for n, k in STAGES[:j]
        )
        residual = "t.rating - (SELECT mu FROM g_mu)" + "".join(f" - {n[0]}{n[1]}.b" for n, _ in STAGES[:j])
        parts.append(
            f"g_{name} AS (SELECT g.penalty, t.{key} AS k, sum({residual}) / (count(*) + g.penalty) AS b "
            f"FROM {fit} t CROSS JOIN grid g{joins} GROUP BY g.penalty, t.{key})"
        )
    return ",\n".join(parts)


_SWEEP_SCORES = (
    "SELECT g.penalty, g.position, s.rating, (SELECT mu FROM g_mu)"
    + "".join(f" + {n[0]}{n[1]}.b" for n, _ in STAGES)
    + " AS pred FROM ftest s CROSS JOIN grid g"
    + "".join(
        f" LEFT JOIN g_{n} {n[0]}{n[1]} ON {n[0]}{n[1]}.penalty = g.penalty AND s.{k} IS NOT DISTINCT FROM {n[0]}{n[1]}.k"
        for n, k in STAGES
    )
)

CURVE = (
    f"WITH {INNER},\n{_features('ftrain', 'train')},\n{_features('ftest', 'test')},\n{_grid_effects('ftrain')},\n"
    f"curve AS (SELECT penalty, position, {_rmse()} AS rmse FROM ({_SWEEP_SCORES}) GROUP BY penalty, position)"
)

PENALTY_SWEEP = CURVE + "\nSELECT penalty, rmse FROM curve"

BEST_PENALTY = CURVE + "\nSELECT penalty, rmse FROM curve WHERE rmse IS NOT NULL ORDER BY rmse, position LIMIT 1"

_BEST = "best AS (SELECT penalty FROM curve WHERE rmse IS NOT NULL ORDER BY rmse, position LIMIT 1)"

REGULARIZED_MODEL = (
    CURVE
    + f",\n{_BEST},\n{_effects('ftrain', '(SELECT penalty FROM best)', 'r')}\n"
    + f"SELECT (SELECT penalty FROM best) AS penalty, {_rmse()} AS rmse, min(pred) AS min_prediction, "
    + f"max(pred) AS max_prediction, count(*) FILTER (WHERE pred IS NULL) AS n_missing FROM ({_predict('ftest', 'r')})"
)

CLAMPED_MODEL = (
    CURVE
    + f",\n{_BEST},\n{_effects('ftrain', '(SELECT penalty FROM best)', 'r')}\n"
    + f"SELECT (SELECT penalty FROM best) AS penalty, {_rmse('c')} AS rmse "
    + f"FROM (SELECT *, {_clamp('pred')} AS c FROM ({_predict('ftest', 'r')}))"
)

FIT_FINAL_MODEL = f"WITH {OUTER},\n{_features('fdev', 'development')},\n{_effects('fdev', '4.75')}\n{_effect_rows('e')}"

FINAL_EVALUATION = (
    f"WITH {OUTER},\n{_features('fdev', 'development')},\n{_features('fval', 'validation')},\n{_effects('fdev', '4.75')}\n"
    f"SELECT CAST(4.75 AS DOUBLE) AS penalty, {_rmse('c')} AS rmse, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE c IS NULL) AS n_missing, {_score(_rmse('c'))} AS score "
    f"FROM (SELECT *, {_clamp('pred')} AS c FROM ({_predict('fval')}))"
)

TOP_MOVIES_BY_EFFECT = f"""WITH {OUTER},
mu AS (SELECT avg(rating) AS mu FROM development),
eff AS (SELECT item_id, sum(rating - (SELECT mu FROM mu)) / (count(*) + 4.75) AS effect, count(*) AS n
        FROM development GROUP BY item_id),
ranked AS (SELECT *, rank() OVER (ORDER BY effect DESC) AS rank FROM eff)
SELECT r.item_id, m.title, r.effect, r.n, r.rank FROM ranked r LEFT JOIN movies m ON r.item_id = m.item_id
WHERE r.rank <= 10"""

TABLE_STRUCTURE = f"""WITH {OUTER}
SELECT CAST(p AS INTEGER) AS position, c AS column_name, t AS data_type, (SELECT count(*) FROM development) AS n_rows
FROM (VALUES (1, 'user_id', 'bigint'), (2, 'item_id', 'bigint'), (3, 'rating', 'double'),
             (4, 'rated_at', 'bigint'), (5, 'title', 'string'), (6, 'genres', 'string')) v(p, c, t)"""

COLUMN_SUMMARY = f"WITH {OUTER}\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1, "
    f"quantile_cont({c}, 0.5) AS median, avg({c}) AS mean, quantile_cont({c}, 0.75) AS q3, "
    f"CAST(max({c}) AS DOUBLE) AS max, count(*) FILTER (WHERE {c} IS NULL) AS n_missing FROM development"
    for c in ("user_id", "item_id", "rating", "rated_at")
)

DISTINCT_COUNTS = f"""WITH {OUTER}
SELECT count(DISTINCT item_id) + max(CASE WHEN item_id IS NULL THEN 1 ELSE 0 END) AS n_items,
       count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS n_users
FROM development"""

TITLE_COUNTS = f"""WITH {OUTER},
c AS (SELECT title, count(*) AS n FROM development GROUP BY title)
SELECT title, n, {_position('title')} AS position FROM c"""

GENRE_COMBINATION_COUNTS = f"""WITH {OUTER},
c AS (SELECT genres, count(*) AS n FROM development GROUP BY genres)
SELECT genres, n, {_position('genres')} AS position FROM c"""

GENRE_TOKENS = "unnest(CASE WHEN genres IS NULL THEN [NULL] ELSE string_split(genres, '|') END)"

GENRE_POPULARITY = f"""WITH {OUTER},
t AS (SELECT {GENRE_TOKENS} AS genre FROM development),
c AS (SELECT genre, count(*) AS n FROM t GROUP BY genre)
SELECT genre, n, {_position('genre')} AS position FROM c"""

TOP_TITLES = f"""WITH {OUTER},
c AS (SELECT title, count(*) AS n FROM development GROUP BY title),
r AS (SELECT title, n, rank() OVER (ORDER BY n DESC) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10"""

RATING_RANGE = f"WITH {OUTER} SELECT min(rating) AS min_rating, max(rating) AS max_rating FROM development"

RATING_HISTOGRAM = f"""WITH {OUTER},
b AS (SELECT CAST(ceil(rating / 0.25 - 0.5) AS BIGINT) AS b FROM development WHERE rating IS NOT NULL),
c AS (SELECT b, count(*) AS n FROM b GROUP BY b),
bins AS (SELECT unnest(range((SELECT min(b) FROM c), (SELECT max(b) FROM c) + 1)) AS b)
SELECT CAST(bins.b * 0.25 AS DOUBLE) AS bin_center, coalesce(c.n, 0) AS n FROM bins LEFT JOIN c ON bins.b = c.b"""

MOVIE_POPULARITY = """SELECT r.item_id, m.title, count(*) AS n_ratings, count(DISTINCT r.user_id) AS n_users,
       avg(r.rating) AS mean_rating
FROM ratings r LEFT JOIN movies m ON r.item_id = m.item_id GROUP BY r.item_id, m.title"""

MONTHLY_VOLUME = """SELECT strftime(make_timestamp(rated_at * 1000000), '%Y-%m') AS month, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       avg(CASE WHEN rating <> floor(rating) THEN 1.0 ELSE 0.0 END)::DOUBLE AS half_star_share
FROM ratings GROUP BY 1"""

RELEASE_YEAR_PROFILE = f"""WITH {JOINED}
SELECT {RELEASE_YEAR} AS release_year, count(DISTINCT item_id) AS n_movies, count(*) AS n_ratings,
       avg(rating) AS mean_rating
FROM joined GROUP BY 1"""

GENRE_MEAN_RATINGS = f"""WITH {JOINED},
t AS (SELECT rating, {GENRE_TOKENS} AS genre FROM joined)
SELECT genre, count(*) AS n_ratings, avg(rating) AS mean_rating FROM t GROUP BY genre"""

USER_ACTIVITY = """SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings GROUP BY user_id"""

VALIDATE_RATINGS = """SELECT 'null_rated_at' AS "check", count(*) FILTER (WHERE rated_at IS NULL) AS n_rows FROM ratings
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings))
UNION ALL SELECT 'repeated_pair', (SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM ratings))
UNION ALL SELECT 'unknown_item', count(*) FROM ratings r WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.item_id = r.item_id)
UNION ALL SELECT 'bad_rating', count(*) FILTER (WHERE rating IS NULL OR rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) FROM ratings"""

DEDUPE_RATINGS = """SELECT user_id, item_id, rating, rated_at, count(*) AS n_copies
FROM ratings GROUP BY user_id, item_id, rating, rated_at"""

LATEST_RATING_PER_PAIR = """SELECT user_id, item_id,
       arg_max(rating, (rated_at IS NOT NULL, rated_at, rating)) AS rating,
       arg_max(rated_at, (rated_at IS NOT NULL, rated_at, rating)) AS rated_at,
       count(*) AS n_ratings
FROM ratings GROUP BY user_id, item_id"""

PARSED_LINES = r"""parsed AS (
  SELECT line_no,
    CASE WHEN regexp_full_match(trim(regexp_replace(split_part(l, '::', 1), '^\s+|\s+$', '', 'g')), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(split_part(l, '::', 1), '^\s+|\s+$', '', 'g') AS BIGINT) END AS item_id,
    CASE WHEN strpos(l, '::') = 0 THEN '' ELSE split_part(l, '::', 2) END AS title,
    CASE WHEN array_length(string_split(l, '::')) < 3 THEN ''
         ELSE substr(l, length(split_part(l, '::', 1)) + length(split_part(l, '::', 2)) + 5) END AS genres
  FROM (SELECT line_no, regexp_replace(line, '\r$', '') AS l FROM movie_lines)
)"""

PARSE_CATALOG_LINES = f"WITH {PARSED_LINES} SELECT * FROM parsed"

WINNERS = """winners AS (
  SELECT item_id, arg_max(title, line_no) AS title, arg_max(genres, line_no) AS genres
  FROM parsed WHERE item_id IS NOT NULL GROUP BY item_id
)"""

REFRESH_CATALOG = f"""WITH {PARSED_LINES}, {WINNERS}
SELECT * FROM winners
UNION ALL SELECT item_id, title, genres FROM movies WHERE item_id NOT IN (SELECT item_id FROM winners)"""

CATALOG_CHANGES = f"""WITH {PARSED_LINES}, {WINNERS}
SELECT coalesce(m.item_id, w.item_id) AS item_id,
  CASE WHEN m.item_id IS NULL THEN 'new' WHEN w.item_id IS NULL THEN 'kept'
       WHEN m.title IS NOT DISTINCT FROM w.title AND m.genres IS NOT DISTINCT FROM w.genres THEN 'same'
       ELSE 'changed' END AS change
FROM movies m FULL OUTER JOIN winners w ON m.item_id = w.item_id"""

ORPHAN_RATINGS = f"""WITH {PARSED_LINES}
SELECT r.item_id, count(*) AS n_ratings, count(DISTINCT r.user_id) AS n_users,
       r.item_id IN (SELECT item_id FROM parsed WHERE item_id IS NOT NULL) AS in_edition
FROM ratings r WHERE r.item_id NOT IN (SELECT item_id FROM movies) GROUP BY r.item_id"""

EXPLODE_GENRES = """SELECT item_id, CAST(coalesce(p, 1) AS INTEGER) AS position, genre FROM (
  SELECT item_id, unnest(CASE WHEN genres IS NULL THEN [NULL] ELSE string_split(genres, '|') END) AS genre,
         unnest(CASE WHEN genres IS NULL THEN [1] ELSE range(1, len(string_split(genres, '|')) + 1) END) AS p
  FROM movies)"""

CATALOG_DEFECTS = f"""WITH shared AS (SELECT title FROM movies GROUP BY title HAVING count(DISTINCT item_id) > 1)
SELECT item_id, 'no_year' AS defect FROM movies WHERE ({RELEASE_YEAR}) IS NULL
UNION ALL SELECT item_id, 'no_genres' FROM movies WHERE genres IS NULL OR genres IN ('', '(no genres listed)')
UNION ALL SELECT item_id, 'genre_spacing' FROM movies WHERE regexp_matches(genres, '(^|\\|)\\s|\\s($|\\|)')
UNION ALL SELECT item_id, 'shared_title' FROM movies WHERE title IN (SELECT title FROM shared)"""

RATING_LINE_FIELDS = r"""lines AS (
  SELECT DISTINCT ON (source_file, line_no) source_file, line_no, line,
         trim(regexp_replace(line, '\r$', ''), ' ') AS t
  FROM rating_lines
), fields AS (
  SELECT *, string_split(t, '::') AS f FROM lines WHERE t <> ''
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS item_id,
    CASE WHEN regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[3] AS DOUBLE) END AS rating,
    CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS rated_at
  FROM fields
), reasons AS (
  SELECT *,
    CASE WHEN len(f) <> 4 THEN 'field_count'
         WHEN user_id IS NULL OR item_id IS NULL OR rating IS NULL OR rated_at IS NULL THEN 'not_a_number'
         WHEN rating < 0.5 OR rating > 5 OR rating * 2 <> floor(rating * 2) THEN 'rating_range' END AS reason
  FROM typed
)"""

INGEST_RATING_FILES = f"""WITH {RATING_LINE_FIELDS}
SELECT source_file, line_no, user_id, item_id, rating, rated_at FROM reasons WHERE reason IS NULL"""

QUARANTINE_SUMMARY = f"""WITH {RATING_LINE_FIELDS}
SELECT source_file, reason, count(*) AS n_lines FROM reasons WHERE reason IS NOT NULL GROUP BY 1, 2"""

LOAD_NEW_RATING_FILES = f"""WITH {RATING_LINE_FIELDS}
SELECT l.source_file, count(*) AS n_lines, count(*) FILTER (WHERE l.t <> '' AND r.reason IS NULL) AS n_loaded,
       count(r.reason) AS n_quarantined, count(*) FILTER (WHERE l.t = '') AS n_blank
FROM lines l LEFT JOIN reasons r ON l.source_file = r.source_file AND l.line_no = r.line_no GROUP BY 1"""

FILE_DELIVERIES = """SELECT source_file, sum(c) AS n_rows, count(*) AS n_lines, max(c) AS deliveries
FROM (SELECT source_file, line_no, count(*) AS c FROM rating_lines GROUP BY 1, 2) GROUP BY 1"""

PARSED_TIME = r"""CASE WHEN (regexp_full_match(rated_at_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        OR regexp_full_match(rated_at_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?')
        OR regexp_full_match(rated_at_text, '[0-9]{14}'))
  THEN CAST(try_strptime(regexp_replace(rated_at_text, '[^0-9]', '', 'g'), '%Y%m%d%H%M%S') AS TIMESTAMP) END"""

FIRSTS = f"""firsts AS (
  SELECT msg_id, arg_min(received_at, received_at) AS received_at, arg_min(user_id, received_at) AS user_id,
         arg_min(item_id, received_at) AS item_id, arg_min(rating, received_at) AS rating,
         arg_min(rated_at_text, received_at) AS rated_at_text
  FROM rating_feed GROUP BY msg_id
), parsed_firsts AS (SELECT *, {PARSED_TIME} AS rated_ts FROM firsts)"""

PARSE_FEED_TIMES = (
    f"SELECT msg_id, CAST(received_at AS TIMESTAMP) AS received_at, rated_at_text, {PARSED_TIME} AS rated_at "
    "FROM rating_feed"
)

FEED_DELIVERY_STATS = """WITH d AS (SELECT CAST(received_at AS DATE) AS day, count(*) AS n_deliveries FROM rating_feed GROUP BY 1),
f AS (SELECT CAST(min(received_at) AS DATE) AS day FROM rating_feed GROUP BY msg_id),
n AS (SELECT day, count(*) AS n_new_messages FROM f GROUP BY day)
SELECT d.day, d.n_deliveries, coalesce(n.n_new_messages, 0) AS n_new_messages,
       d.n_deliveries - coalesce(n.n_new_messages, 0) AS n_repeats
FROM d LEFT JOIN n ON d.day = n.day"""

LATE_FEED_ARRIVALS = f"""WITH {FIRSTS},
l AS (SELECT *, (epoch_us(CAST(received_at AS TIMESTAMP)) - epoch_us(rated_ts)) / 1000000.0 AS s FROM parsed_firsts)
SELECT CASE WHEN rated_ts IS NULL THEN 'unparsed' WHEN s < 0 THEN 'ahead' WHEN s < 120 THEN '0-2m'
            WHEN s < 3600 THEN '2m-1h' WHEN s < 86400 THEN '1h-1d' WHEN s < 2592000 THEN '1d-30d' ELSE '30d+' END AS band,
       count(*) AS n_messages
FROM l GROUP BY 1"""

SCORABLE_FEED_ROWS = f"""WITH {FIRSTS}
SELECT msg_id, user_id, item_id FROM firsts
WHERE user_id IN (SELECT user_id FROM ratings) AND item_id IN (SELECT item_id FROM ratings)"""

INGEST_RATING_FEED = f"""WITH {FIRSTS}
SELECT msg_id, CAST(received_at AS TIMESTAMP) AS received_at, user_id, item_id, rating,
       CAST(epoch(rated_ts) AS BIGINT) AS rated_at
FROM parsed_firsts WHERE rating IS NOT NULL AND rated_ts IS NOT NULL"""

STREAM_ITEM_STATS = """SELECT item_id, count(*) AS n_ratings, sum(rating) AS sum_rating, avg(rating) AS mean_rating
FROM ratings GROUP BY item_id"""

APPROX_TOP_MOVIES = """SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM ratings)"""

TEST_PREDICTIONS = (
    CURVE
    + f",\n{_BEST},\n{_effects('ftrain', '(SELECT penalty FROM best)', 'r')}\n"
    + "SELECT user_id, item_id, rating, rated_at, pred AS prediction, "
    + f"{_clamp('pred')} AS clamped_prediction FROM ({_predict('ftest', 'r')})"
)

_FINAL_SCORED = f"""scored AS (SELECT *, {_clamp('pred')} AS c FROM ({_predict('fval')})),
dev_n AS (SELECT user_id, count(*) AS dn FROM development GROUP BY user_id)"""

ERROR_BY_USER_ACTIVITY = (
    f"WITH {OUTER},\n{_features('fdev', 'development')},\n{_features('fval', 'validation')},\n"
    f"{_effects('fdev', '4.75')},\n{_FINAL_SCORED}\n"
    "SELECT CASE WHEN dn >= 1000 THEN '1000+' WHEN dn >= 100 THEN '100-999' WHEN dn >= 10 THEN '10-99' ELSE '1-9' END AS band, "
    f"count(*) AS n_rows, {_rmse('c')} AS rmse, avg(c - rating) AS mean_error "
    "FROM scored s JOIN dev_n d ON s.user_id = d.user_id GROUP BY 1"
)

_FINAL_FEATURES = f"{_features('fdev', 'development')},\n{_features('fval', 'validation')}"

_PUBLISHED_CTES = (
    _effects("fdev", "(SELECT penalty FROM best)", "p", mean="(SELECT avg(rating) FROM ftrain)",
             skip={"month": ("genres",)})
    + f",\npub AS (SELECT *, {_clamp('pred')} AS c FROM ({_predict('fval', 'p')}))"
)

_MIXED_STAGES = STAGES[:4]
_MIXED_CTES = (
    _effects("fdev", "4.75", "x", stages=_MIXED_STAGES, fits={"user": "ftrain", "genres": "ftrain", "year": "ftrain"})
    + f",\nmixed AS (SELECT *, {_clamp('pred')} AS c FROM ({_predict('fval', 'x', 4, _MIXED_STAGES)}))"
)

FINAL_VALIDATION = (
    f"{CURVE},\n{_BEST},\n{_FINAL_FEATURES},\n{_PUBLISHED_CTES}\n"
    f"SELECT (SELECT penalty FROM best) AS penalty, {_rmse('c')} AS rmse, count(*) AS n_rows, "
    f"{_score(_rmse('c'))} AS score FROM pub"
)

FINAL_EVALUATION_MIXED = (
    f"WITH {INNER},\n{_features('ftrain', 'train')},\n{_FINAL_FEATURES},\n{_MIXED_CTES}\n"
    "SELECT sqrt(avg((rating - c) * (rating - c)) FILTER (WHERE c IS NOT NULL)) AS rmse, "
    "count(*) FILTER (WHERE c IS NOT NULL) AS n_scored, count(*) FILTER (WHERE c IS NULL) AS n_missing FROM mixed"
)

FINAL_COMPARISON = (
    f"{CURVE},\n{_BEST},\n{_FINAL_FEATURES},\n{_PUBLISHED_CTES},\n{_MIXED_CTES},\n"
    f"{_effects('fdev', '(SELECT penalty FROM best)', 'cb')},\n{_effects('fdev', '4.75', 'cf')}\n"
    f"""SELECT 'consistent, best penalty' AS variant, (SELECT penalty FROM best) AS penalty, {_rmse('c')} AS rmse,
       count(*) FILTER (WHERE c IS NULL) AS n_missing
FROM (SELECT *, {_clamp('pred')} AS c FROM ({_predict('fval', 'cb')}))
UNION ALL
SELECT 'consistent, 4.75', 4.75, {_rmse('c')}, count(*) FILTER (WHERE c IS NULL)
FROM (SELECT *, {_clamp('pred')} AS c FROM ({_predict('fval', 'cf')}))
UNION ALL
SELECT 'published', (SELECT penalty FROM best), {_rmse('c')}, count(*) FILTER (WHERE c IS NULL) FROM pub
UNION ALL
SELECT 'mixed', 4.75, sqrt(avg((rating - c) * (rating - c)) FILTER (WHERE c IS NOT NULL)),
       count(*) FILTER (WHERE c IS NULL) FROM mixed"""
)

STREAM_FEED_HOURLY_COUNTS = f"""WITH {FIRSTS},
accepted AS (SELECT * FROM parsed_firsts WHERE rating IS NOT NULL AND rated_ts IS NOT NULL)
SELECT date_trunc('hour', rated_ts) AS window_start, count(*) AS n_messages, count(DISTINCT item_id) AS n_items,
       avg(rating) AS mean_rating
FROM accepted GROUP BY 1"""

CONSOLIDATE_RATINGS = f"""WITH {RATING_LINE_FIELDS}, {FIRSTS}
SELECT user_id, item_id, rating, rated_at, 'log' AS source FROM ratings
UNION ALL SELECT user_id, item_id, rating, rated_at, 'file' FROM reasons WHERE reason IS NULL
UNION ALL SELECT user_id, item_id, rating, CAST(epoch(rated_ts) AS BIGINT), 'feed' FROM parsed_firsts
  WHERE rating IS NOT NULL AND rated_ts IS NOT NULL"""

SIMILAR_MOVIES = f"""WITH latest AS ({LATEST_RATING_PER_PAIR}),
c AS (SELECT user_id, item_id, rating - avg(rating) OVER (PARTITION BY user_id) AS v FROM latest),
norms AS (SELECT item_id, sum(v * v) AS s FROM c GROUP BY item_id),
pairs AS (
  SELECT a.item_id, b.item_id AS similar_item_id, sum(a.v * b.v) AS dot, count(*) AS n_common
  FROM c a JOIN c b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2
),
scored AS (
  SELECT p.item_id, similar_item_id, dot / sqrt(x.s * y.s) AS similarity, n_common
  FROM pairs p JOIN norms x ON p.item_id = x.item_id JOIN norms y ON p.similar_item_id = y.item_id
  WHERE x.s > 0 AND y.s > 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, similar_item_id) AS rank
  FROM scored WHERE round(similarity, 9) > 0
)
SELECT item_id, rank, similar_item_id, similarity, n_common FROM ranked WHERE rank <= 10"""

def _fits(fit: str, fits: str, rows: str) -> str:
    """CTEs ``fits`` (id, penalty, part), ``f_mu`` and ``f_<factor>`` (id, k, b): one fit per
    row of ``fits``, on the rows t of ``fit`` that meet ``rows`` for its row g."""
    parts = [
        f"fits AS ({fits})",
        f"f_mu AS (SELECT g.id, avg(t.rating) AS mu FROM {fit} t JOIN fits g ON {rows} GROUP BY g.id)",
    ]
    for j, (name, key) in enumerate(STAGES):
        joins = "".join(f" JOIN f_{n} _{n} ON _{n}.id = g.id AND t.{k} IS NOT DISTINCT FROM _{n}.k" for n, k in STAGES[:j])
        residual = "t.rating - m.mu" + "".join(f" - _{n}.b" for n, _ in STAGES[:j])
        parts.append(
            f"f_{name} AS (SELECT g.id, t.{key} AS k, sum({residual}) / (count(*) + any_value(g.penalty)) AS b "
            f"FROM {fit} t JOIN fits g ON {rows} JOIN f_mu m ON m.id = g.id{joins} GROUP BY g.id, t.{key})"
        )
    return ",\n".join(parts)


def _scored_by_fits(src: str, rows: str) -> str:
    """Rows s of ``src`` with the prediction of each fit g that meets ``rows``."""
    joins = "".join(f" LEFT JOIN f_{n} _{n} ON _{n}.id = g.id AND s.{k} IS NOT DISTINCT FROM _{n}.k" for n, k in STAGES)
    effects = "".join(f" + _{n}.b" for n, _ in STAGES)
    return f"SELECT s.*, g.id, g.penalty, m.mu, m.mu{effects} AS pred FROM {src} s JOIN fits g ON {rows} JOIN f_mu m ON m.id = g.id{joins}"


BACKTEST_BY_YEAR = f"""WITH {JOINED},
{_features('feat', 'joined')},
dated AS (SELECT *, year(make_timestamp(rated_at * 1000000)) AS y FROM feat WHERE rated_at IS NOT NULL),
{_fits('dated', "SELECT DISTINCT y AS id, CAST(4.75 AS DOUBLE) AS penalty, y AS part FROM dated WHERE y > (SELECT min(y) FROM dated)", 't.y < g.part')},
scored AS ({_scored_by_fits('dated', 's.y = g.part')})
SELECT CAST(id AS INTEGER) AS year, count(pred) AS n_scored, count(*) FILTER (WHERE pred IS NULL) AS n_missing,
       sqrt(avg(power(rating - {_clamp('pred')}, 2))) AS rmse,
       sqrt(avg(power(rating - mu, 2)) FILTER (WHERE pred IS NOT NULL)) AS mean_only_rmse
FROM scored GROUP BY id"""

CROSS_VALIDATE_PENALTY = f"""WITH {OUTER},
{_features('fdev', 'development')},
folds AS (
  SELECT *, CAST('0x' || substr(md5(concat_ws(':', '3', CAST(user_id AS VARCHAR), CAST(item_id AS VARCHAR),
                                             CAST(rated_at AS VARCHAR))), 1, 8) AS BIGINT) % 5 AS fold FROM fdev
),
{_fits('folds', "SELECT f * 41 + i AS id, i * 0.25::DOUBLE AS penalty, f AS part FROM range(5) a(f), range(41) b(i)", 't.fold <> g.part')},
curve AS (
  SELECT penalty, sqrt(avg(power(rating - pred, 2))) AS rmse, count(pred) AS n_scored,
         count(*) FILTER (WHERE pred IS NULL) AS n_missing
  FROM ({_scored_by_fits('folds', 's.fold = g.part')}) GROUP BY penalty
)
SELECT *, row_number() OVER (ORDER BY round(rmse, 9) NULLS LAST, penalty) = 1 AND rmse IS NOT NULL AS best FROM curve"""

PENALTY_CURVE_VALIDATION = f"""{CURVE},
{_features('fval', 'validation')},
v AS (
  SELECT penalty, sqrt(avg(power(rating - pred, 2))) AS rmse, count(pred) AS n_scored,
         count(*) FILTER (WHERE pred IS NULL) AS n_missing
  FROM ({_SWEEP_SCORES.replace('ftest', 'fval')}) GROUP BY penalty
)
SELECT c.penalty, c.rmse AS test_rmse, v.rmse AS validation_rmse, v.n_scored, v.n_missing
FROM curve c JOIN v ON c.penalty = v.penalty"""

EFFECT_STABILITY = f"""WITH {OUTER},
dated AS (SELECT item_id, rating, rated_at FROM development WHERE rated_at IS NOT NULL),
halves AS (SELECT *, rated_at <= (SELECT quantile_disc(rated_at, 0.5) FROM dated) AS early FROM dated),
above AS (SELECT *, rating - avg(rating) OVER (PARTITION BY early) AS r FROM halves),
items AS (
  SELECT item_id, count(*) FILTER (WHERE early) AS n_early, count(*) FILTER (WHERE NOT early) AS n_late,
         sum(r) FILTER (WHERE early) AS s_early, sum(r) FILTER (WHERE NOT early) AS s_late
  FROM above GROUP BY item_id
),
effects AS (
  SELECT item_id, n_early, n_late, s_early / nullif(n_early, 0) AS e, s_late / nullif(n_late, 0) AS l,
         s_early / (n_early + 4.75) AS es, s_late / (n_late + 4.75) AS ls FROM items
)
SELECT *, abs(e - l) AS gap, abs(es - ls) AS shrunk_gap, abs(es - ls) < abs(e - l) AS stabilized FROM effects"""

# Catalog movies rated in development, with the part of their score that all users share.
_CATALOG_SCORES = f"""cat AS (
  SELECT m.item_id, i.n, (SELECT mu FROM e_mu) + i.b + g.b + y.b AS shared
  FROM (SELECT *, {RELEASE_YEAR} AS release_year FROM movies) m JOIN e_item i ON m.item_id = i.k
  JOIN e_genres g ON m.genres IS NOT DISTINCT FROM g.k JOIN e_year y ON m.release_year IS NOT DISTINCT FROM y.k
)"""

RECOMMEND_MOVIES = f"""WITH {OUTER},
{_features('fdev', 'development')},
{_effects('fdev', '4.75')},
{_CATALOG_SCORES},
open AS (
  SELECT u.k AS user_id, c.item_id, c.shared + u.b AS score,
         row_number() OVER (PARTITION BY u.k ORDER BY round(c.shared, 9) DESC, c.item_id) AS rank
  FROM e_user u CROSS JOIN cat c
  WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.k AND r.item_id = c.item_id)
)
SELECT user_id, rank, item_id, score FROM open WHERE rank <= 10"""

EVALUATE_RECOMMENDATIONS = f"""WITH {OUTER},
{_features('fdev', 'development')},
{_effects('fdev', '4.75')},
{_CATALOG_SCORES},
open AS (
  SELECT u.k AS user_id, c.*,
         EXISTS (SELECT 1 FROM validation v WHERE v.user_id = u.k AND v.item_id = c.item_id AND v.rating >= 4) AS liked
  FROM e_user u CROSS JOIN cat c
  WHERE NOT EXISTS (SELECT 1 FROM development r WHERE r.user_id = u.k AND r.item_id = c.item_id)
),
lists AS (
  SELECT 'model' AS method, user_id, liked,
         row_number() OVER (PARTITION BY user_id ORDER BY round(shared, 9) DESC, item_id) AS rank FROM open
  UNION ALL
  SELECT 'popular', user_id, liked, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, item_id) FROM open
),
users AS (
  SELECT method, user_id, count(*) AS n, count(*) FILTER (WHERE rank <= 10) AS hits,
         coalesce(sum(1 / log2(rank + 1)) FILTER (WHERE rank <= 10), 0) AS gain
  FROM lists WHERE liked GROUP BY method, user_id
)
SELECT method, count(*) AS n_users, avg(CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS hit_rate,
       avg(hits / n) AS recall,
       avg(gain / list_sum(list_transform(range(1, least(n, 10) + 1), lambda i: 1 / log2(i + 1)))) AS ndcg
FROM users GROUP BY method"""

QUERIES: dict[str, str] = {
    "test_predictions": TEST_PREDICTIONS,
    "error_by_user_activity": ERROR_BY_USER_ACTIVITY,
    "final_validation": FINAL_VALIDATION,
    "final_evaluation_mixed": FINAL_EVALUATION_MIXED,
    "final_comparison": FINAL_COMPARISON,
    "stream_feed_hourly_counts": STREAM_FEED_HOURLY_COUNTS,
    "enrich_ratings": ENRICH_RATINGS,
    "rating_features": RATING_FEATURES,
    "stratified_holdout_flags": STRATIFIED_HOLDOUT_FLAGS,
    "prepare_holdout": PREPARE_HOLDOUT,
    "uncovered_holdout_rows": UNCOVERED_HOLDOUT_ROWS,
    "train_test_split": TRAIN_TEST_SPLIT,
    "split_summary": SPLIT_SUMMARY,
    "effect_tables": EFFECT_TABLES,
    "model_ladder": MODEL_LADDER,
    "penalty_sweep": PENALTY_SWEEP,
    "best_penalty": BEST_PENALTY,
    "regularized_model": REGULARIZED_MODEL,
    "clamped_model": CLAMPED_MODEL,
    "fit_final_model": FIT_FINAL_MODEL,
    "final_evaluation": FINAL_EVALUATION,
    "top_movies_by_effect": TOP_MOVIES_BY_EFFECT,
    "table_structure": TABLE_STRUCTURE,
    "column_summary": COLUMN_SUMMARY,
    "distinct_counts": DISTINCT_COUNTS,
    "title_counts": TITLE_COUNTS,
    "genre_combination_counts": GENRE_COMBINATION_COUNTS,
    "genre_popularity": GENRE_POPULARITY,
    "top_titles": TOP_TITLES,
    "rating_range": RATING_RANGE,
    "rating_histogram": RATING_HISTOGRAM,
    "movie_popularity": MOVIE_POPULARITY,
    "monthly_volume": MONTHLY_VOLUME,
    "release_year_profile": RELEASE_YEAR_PROFILE,
    "genre_mean_ratings": GENRE_MEAN_RATINGS,
    "user_activity": USER_ACTIVITY,
    "validate_ratings": VALIDATE_RATINGS,
    "dedupe_ratings": DEDUPE_RATINGS,
    "latest_rating_per_pair": LATEST_RATING_PER_PAIR,
    "orphan_ratings": ORPHAN_RATINGS,
    "parse_feed_times": PARSE_FEED_TIMES,
    "feed_delivery_stats": FEED_DELIVERY_STATS,
    "late_feed_arrivals": LATE_FEED_ARRIVALS,
    "scorable_feed_rows": SCORABLE_FEED_ROWS,
    "ingest_rating_feed": INGEST_RATING_FEED,
    "stream_item_stats": STREAM_ITEM_STATS,
    "approx_top_movies": APPROX_TOP_MOVIES,
}
