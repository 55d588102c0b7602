r"""DuckDB statements that state what the jobs return, for tests.

Each constant is a query over views named after the tables (``titles``,
``ratings``, ``crew``, ``principals``, ``people``, ``rating_updates``,
``dump_lines``).  They are written the plain way -- join every ranked row
to every matching row and count -- so they check the Spark plans, which
pre-aggregate and distribute the same work differently.  Ranks pin the
order among rows that tie on every ranking key by the remaining columns,
as the Spark jobs do.  ``'\N'`` is the two characters backslash, N.
"""

# Rated movies, the mean over them, and the rows with at least 50 votes.
SCORED_CTES = r"""
rated AS (
  SELECT r.titleId, r.averageRating, r.numberOfVotes, t.primaryTitle
  FROM titles t JOIN ratings r ON t.titleId = r.titleId
  WHERE t.titleType = 'movie'),
mean AS (SELECT CAST(sum(numberOfVotes) AS DOUBLE) / count(numberOfVotes) AS m FROM rated),
scored AS (
  SELECT rated.*, (CAST(numberOfVotes AS DOUBLE) / mean.m) * averageRating AS rankingValue
  FROM rated, mean WHERE numberOfVotes >= 50),
ranking AS (
  SELECT titleId, averageRating, numberOfVotes, primaryTitle, rankingValue,
         CAST(row_number() OVER (ORDER BY rankingValue DESC NULLS LAST, numberOfVotes DESC,
              titleId ASC, averageRating ASC NULLS FIRST, primaryTitle ASC NULLS FIRST) AS INTEGER) AS rank
  FROM scored)
"""
_SCORED = "WITH " + SCORED_CTES


def _tokens(col: str) -> str:
    return (
        rf"CASE WHEN {col} IS NULL OR {col} = '' OR {col} = '\N' OR rtrim({col}, ',') = '' "
        rf"THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim({col}, ','), ',') END"
    )


# Credit rows of every ranked row (``basis``), one per credit.
def credit_rows_ctes(basis: str) -> str:
    return rf""",
lists AS (SELECT c.titleId, c.directorIds, c.writerIds FROM {basis} b JOIN crew c ON b.titleId = c.titleId),
credit AS (
  SELECT 'director' AS role, unnest({_tokens('directorIds')}) AS personId FROM lists
  UNION ALL
  SELECT 'writer' AS role, unnest({_tokens('writerIds')}) AS personId FROM lists
  UNION ALL
  SELECT 'principal' AS role, p.principalId AS personId
  FROM {basis} b JOIN principals p ON b.titleId = p.titleId WHERE p.principalId IS NOT NULL),
counts AS (
  SELECT personId,
         CAST(count(*) AS BIGINT) AS totalCredits,
         CAST(count(*) FILTER (WHERE role = 'director') AS BIGINT) AS directorCredits,
         CAST(count(*) FILTER (WHERE role = 'writer') AS BIGINT) AS writerCredits,
         CAST(count(*) FILTER (WHERE role = 'principal') AS BIGINT) AS principalCredits
  FROM credit GROUP BY personId)
"""


LEADERBOARD_SELECT = """
SELECT pe.primaryName AS name, c.totalCredits, c.directorCredits, c.writerCredits, c.principalCredits
FROM counts c JOIN people pe ON c.personId = pe.personId
ORDER BY c.totalCredits DESC, name ASC NULLS FIRST, c.personId
"""

RATED_MOVIES = _SCORED + "SELECT * FROM rated"

MEAN_VOTES = _SCORED + "SELECT m AS averageNumberOfVotes FROM mean"

WEIGHTED_SCORES = (
    _SCORED
    + """SELECT titleId, numberOfVotes, averageRating,
       (CAST(numberOfVotes AS DOUBLE) / mean.m) * averageRating AS rankingValue
FROM rated, mean"""
)

MOVIE_RANKING = _SCORED + "SELECT * FROM ranking ORDER BY rank"

TOP20_MOVIES = _SCORED + "SELECT * FROM ranking WHERE rank <= 20 ORDER BY rank"

RANKING_SUPPLIED_MEAN = """
SELECT titleId, averageRating, numberOfVotes,
       (CAST(numberOfVotes AS DOUBLE) / 60.0) * averageRating AS rankingValue,
       CAST(row_number() OVER (ORDER BY (CAST(numberOfVotes AS DOUBLE) / 60.0) * averageRating DESC NULLS LAST,
            numberOfVotes DESC, titleId ASC, averageRating ASC NULLS FIRST) AS INTEGER) AS rank
FROM ratings WHERE numberOfVotes >= 50
ORDER BY rank
"""

RANKING_PER_TITLE_TYPE = r"""
WITH rated AS (
  SELECT t.titleType, r.titleId, r.averageRating, r.numberOfVotes, t.primaryTitle
  FROM titles t JOIN ratings r ON t.titleId = r.titleId WHERE t.titleType IS NOT NULL),
means AS (
  SELECT titleType, CAST(sum(numberOfVotes) AS DOUBLE) / count(numberOfVotes) AS m
  FROM rated GROUP BY titleType),
scored AS (
  SELECT rated.*, (CAST(numberOfVotes AS DOUBLE) / means.m) * averageRating AS rankingValue
  FROM rated JOIN means ON rated.titleType = means.titleType WHERE numberOfVotes >= 50)
SELECT titleType, titleId, averageRating, numberOfVotes, primaryTitle, rankingValue,
       CAST(row_number() OVER (PARTITION BY titleType ORDER BY rankingValue DESC NULLS LAST,
            numberOfVotes DESC, titleId ASC, averageRating ASC NULLS FIRST,
            primaryTitle ASC NULLS FIRST) AS INTEGER) AS rank
FROM scored
"""

SPLIT_ID_LIST = f"""
SELECT titleId, {_tokens('directorIds')} AS directorList, {_tokens('writerIds')} AS writerList FROM crew
"""

CREW_PERSON_ROWS = f"""
SELECT titleId, 'director' AS role, unnest({_tokens('directorIds')}) AS personId FROM crew
UNION ALL
SELECT titleId, 'writer' AS role, unnest({_tokens('writerIds')}) AS personId FROM crew
"""

DIRECTOR_CREDITS = (
    _SCORED
    + f"""
SELECT personId, CAST(count(*) AS BIGINT) AS directorCredits
FROM (SELECT unnest({_tokens('c.directorIds')}) AS personId
      FROM scored s JOIN crew c ON s.titleId = c.titleId)
GROUP BY personId"""
)

WRITER_CREDITS = (
    _SCORED
    + f"""
SELECT personId, CAST(count(*) AS BIGINT) AS writerCredits
FROM (SELECT unnest({_tokens('c.writerIds')}) AS personId
      FROM scored s JOIN crew c ON s.titleId = c.titleId)
GROUP BY personId"""
)

PRINCIPAL_CREDITS = (
    _SCORED
    + """
SELECT p.principalId AS personId, CAST(count(p.principalId) AS BIGINT) AS principalCredits
FROM scored s JOIN principals p ON s.titleId = p.titleId
GROUP BY p.principalId"""
)

COUNT_BY_PERSON = """
SELECT principalId AS personId, CAST(count(principalId) AS BIGINT) AS credits
FROM principals GROUP BY principalId
"""

PERSON_CREDIT_COUNTS = _SCORED + credit_rows_ctes("scored") + "SELECT * FROM counts"

CREDIT_LEADERBOARD = _SCORED + credit_rows_ctes("scored") + LEADERBOARD_SELECT

CREDIT_LEADERBOARD_TOP20 = (
    _SCORED
    + ", top AS (SELECT * FROM ranking WHERE rank <= 20)"
    + credit_rows_ctes("top")
    + LEADERBOARD_SELECT
)

ORPHAN_CREDIT_IDS = (
    _SCORED
    + credit_rows_ctes("scored")
    + "SELECT * FROM counts WHERE personId NOT IN (SELECT personId FROM people WHERE personId IS NOT NULL)"
)

ROLE_LEADERBOARDS = (
    _SCORED
    + credit_rows_ctes("scored")
    + """,
named AS (
  SELECT c.*, pe.primaryName AS name FROM counts c JOIN people pe ON c.personId = pe.personId),
per_role AS (
  SELECT 'director' AS role, name, directorCredits AS credits, totalCredits, personId FROM named WHERE directorCredits > 0
  UNION ALL
  SELECT 'writer', name, writerCredits, totalCredits, personId FROM named WHERE writerCredits > 0
  UNION ALL
  SELECT 'principal', name, principalCredits, totalCredits, personId FROM named WHERE principalCredits > 0),
numbered AS (
  SELECT role, CAST(row_number() OVER (PARTITION BY role ORDER BY credits DESC, name ASC NULLS FIRST,
         personId) AS INTEGER) AS position, name, credits, totalCredits
  FROM per_role)
SELECT * FROM numbered WHERE position <= 20"""
)

DOUBLE_COUNTED_CREDITS = (
    _SCORED
    + f""",
titles_ranked AS (SELECT DISTINCT titleId FROM scored),
crew_ids AS (
  SELECT c.titleId, 'director' AS role, unnest({_tokens('c.directorIds')}) AS personId
  FROM titles_ranked t JOIN crew c ON t.titleId = c.titleId
  UNION ALL
  SELECT c.titleId, 'writer' AS role, unnest({_tokens('c.writerIds')}) AS personId
  FROM titles_ranked t JOIN crew c ON t.titleId = c.titleId),
crew_roles AS (
  SELECT titleId, personId, bool_or(role = 'director') AS d, bool_or(role = 'writer') AS w
  FROM crew_ids GROUP BY titleId, personId),
billed AS (
  SELECT DISTINCT p.titleId, p.principalId AS personId
  FROM titles_ranked t JOIN principals p ON t.titleId = p.titleId WHERE p.principalId IS NOT NULL)
SELECT c.titleId, c.personId,
       CASE WHEN d AND w THEN 'both' WHEN d THEN 'director' ELSE 'writer' END AS crew_role
FROM crew_roles c JOIN billed b ON c.titleId = b.titleId AND c.personId = b.personId"""
)

HEAVY_CREDIT_HOLDERS = """
WITH counts AS (
  SELECT principalId AS personId, CAST(count(*) AS BIGINT) AS credits
  FROM principals WHERE principalId IS NOT NULL GROUP BY principalId)
SELECT * FROM counts WHERE credits >= 0.01 * (SELECT sum(credits) FROM counts)
"""

CREW_LIST_ANOMALIES = r"""
WITH lists AS (
  SELECT titleId, 'directorIds' AS list, directorIds AS value FROM crew
  UNION ALL
  SELECT titleId, 'writerIds' AS list, writerIds AS value FROM crew),
flagged AS (
  SELECT titleId, list, value,
         suffix(value, ',') AS trailing_comma,
         (contains(value, ',,') OR prefix(value, ',')) AS empty_token,
         (len(list_distinct(list_filter(string_split(rtrim(value, ','), ','), lambda x: x <> '')))
          < len(list_filter(string_split(rtrim(value, ','), ','), lambda x: x <> ''))) AS repeated_id,
         regexp_matches(value, '[\s\v\p{Z}]') AS blank
  FROM lists WHERE value IS NOT NULL AND value <> '' AND value <> '\N')
SELECT * FROM flagged WHERE trailing_comma OR empty_token OR repeated_id OR blank
"""

SHARED_NAMES = """
SELECT primaryName AS name, CAST(count(DISTINCT personId) AS BIGINT) AS persons
FROM people WHERE primaryName IS NOT NULL
GROUP BY primaryName HAVING count(DISTINCT personId) >= 2
"""

MOVIE_TYPE_VARIANTS = """
WITH v AS (SELECT titleType, titleId FROM titles
           WHERE lower(trim(titleType)) = 'movie' AND titleType <> 'movie')
SELECT titleType,
       CAST(count(*) AS BIGINT) AS titles_rows,
       CAST((SELECT count(*) FROM v v2 JOIN ratings r ON v2.titleId = r.titleId
             WHERE v2.titleType = v.titleType) AS BIGINT) AS rated_rows
FROM v GROUP BY titleType
"""

UNMATCHED_RATINGS = """
SELECT r.* FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM titles t WHERE t.titleId = r.titleId)
"""

REPEATED_TITLE_IDS = """
WITH t AS (
  SELECT 'titles' AS source, titleId, CAST(count(*) AS BIGINT) AS rows,
         CAST(count(DISTINCT (titleId, titleType, primaryTitle, originalTitle, isAdult, startYear,
                              endYear, runtimeMinutes, genres)) AS BIGINT) AS distinct_rows
  FROM titles GROUP BY titleId),
r AS (
  SELECT 'ratings', titleId, CAST(count(*) AS BIGINT),
         CAST(count(DISTINCT (titleId, averageRating, numberOfVotes)) AS BIGINT)
  FROM ratings GROUP BY titleId),
c AS (
  SELECT 'crew', titleId, CAST(count(*) AS BIGINT),
         CAST(count(DISTINCT (titleId, directorIds, writerIds)) AS BIGINT)
  FROM crew GROUP BY titleId)
SELECT * FROM (SELECT * FROM t UNION ALL SELECT * FROM r UNION ALL SELECT * FROM c) WHERE rows > 1
"""

REPORT_PREVIEW_RANKING = (
    _SCORED
    + """,
texts AS (
  SELECT rank AS r,
         coalesce(CAST(titleId AS VARCHAR), 'null') AS titleId,
         coalesce(CAST(averageRating AS VARCHAR), 'null') AS averageRating,
         coalesce(CAST(numberOfVotes AS VARCHAR), 'null') AS numberOfVotes,
         coalesce(CAST(primaryTitle AS VARCHAR), 'null') AS primaryTitle,
         coalesce(CAST(rankingValue AS VARCHAR), 'null') AS rankingValue,
         CAST(rank AS VARCHAR) AS rank
  FROM ranking WHERE rank <= 20)
SELECT
  CASE WHEN length(titleId) > 20 THEN substr(titleId, 1, 17) || '...' ELSE titleId END AS titleId,
  CASE WHEN length(averageRating) > 20 THEN substr(averageRating, 1, 17) || '...' ELSE averageRating END AS averageRating,
  CASE WHEN length(numberOfVotes) > 20 THEN substr(numberOfVotes, 1, 17) || '...' ELSE numberOfVotes END AS numberOfVotes,
  CASE WHEN length(primaryTitle) > 20 THEN substr(primaryTitle, 1, 17) || '...' ELSE primaryTitle END AS primaryTitle,
  CASE WHEN length(rankingValue) > 20 THEN substr(rankingValue, 1, 17) || '...' ELSE rankingValue END AS rankingValue,
  rank
FROM texts ORDER BY r"""
)

REPORT_PREVIEW_CREDITS = (
    _SCORED
    + credit_rows_ctes("scored")
    + """,
board AS (
  SELECT CAST(row_number() OVER (ORDER BY c.totalCredits DESC, pe.primaryName ASC NULLS FIRST,
              c.personId) AS INTEGER) AS position,
         coalesce(pe.primaryName, 'null') AS name,
         CAST(c.totalCredits AS VARCHAR) AS totalCredits, CAST(c.directorCredits AS VARCHAR) AS directorCredits,
         CAST(c.writerCredits AS VARCHAR) AS writerCredits, CAST(c.principalCredits AS VARCHAR) AS principalCredits
  FROM counts c JOIN people pe ON c.personId = pe.personId)
SELECT position,
       CASE WHEN length(name) > 20 THEN substr(name, 1, 17) || '...' ELSE name END AS name,
       totalCredits, directorCredits, writerCredits, principalCredits
FROM board WHERE position <= 20 ORDER BY position"""
)

# The feed: newest snapshot per title, and ratings merged with it.
_MERGED = """
WITH latest AS (
  SELECT titleId, averageRating, numberOfVotes, snapshot_at, update_id
  FROM rating_updates
  QUALIFY row_number() OVER (PARTITION BY titleId
                             ORDER BY snapshot_at DESC, received_at DESC, update_id DESC) = 1),
merged AS (
  SELECT titleId, averageRating, numberOfVotes FROM ratings
  WHERE titleId NOT IN (SELECT titleId FROM latest)
  UNION ALL
  SELECT titleId, averageRating, numberOfVotes FROM latest)
"""

LATEST_RATING_PER_TITLE = _MERGED + "SELECT * FROM latest"

RATINGS_UPSERT = _MERGED + "SELECT * FROM merged"

_SCORED_AFTER_UPDATES = (
    _MERGED
    + r""",
rated AS (
  SELECT r.titleId, r.averageRating, r.numberOfVotes, t.primaryTitle
  FROM titles t JOIN merged r ON t.titleId = r.titleId
  WHERE t.titleType = 'movie'),
mean AS (SELECT CAST(sum(numberOfVotes) AS DOUBLE) / count(numberOfVotes) AS m FROM rated),
scored AS (
  SELECT rated.*, (CAST(numberOfVotes AS DOUBLE) / mean.m) * averageRating AS rankingValue
  FROM rated, mean WHERE numberOfVotes >= 50),
ranking AS (
  SELECT titleId, averageRating, numberOfVotes, primaryTitle, rankingValue,
         CAST(row_number() OVER (ORDER BY rankingValue DESC NULLS LAST, numberOfVotes DESC,
              titleId ASC, averageRating ASC NULLS FIRST, primaryTitle ASC NULLS FIRST) AS INTEGER) AS rank
  FROM scored)
"""
)

RANKING_AFTER_UPDATES = _SCORED_AFTER_UPDATES + "SELECT * FROM ranking ORDER BY rank"

TOP20_AFTER_UPDATES = _SCORED_AFTER_UPDATES + "SELECT * FROM ranking WHERE rank <= 20 ORDER BY rank"

CREDIT_LEADERBOARD_AFTER_UPDATES = _SCORED_AFTER_UPDATES + credit_rows_ctes("scored") + LEADERBOARD_SELECT

DEDUP_RATING_UPDATES = "SELECT DISTINCT * FROM rating_updates"

LATE_UPDATE_REPORT = """
WITH d AS (SELECT DISTINCT * FROM rating_updates)
SELECT CAST(timezone('UTC', snapshot_at) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(snapshot_at) > 86400000000) AS BIGINT) AS late,
       CAST(floor(max(epoch_us(received_at) - epoch_us(snapshot_at)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM d GROUP BY 1
"""

CONFLICTING_SNAPSHOTS = """
WITH d AS (SELECT DISTINCT * FROM rating_updates)
SELECT titleId, snapshot_at,
       CAST(count(DISTINCT (averageRating, numberOfVotes)) AS BIGINT) AS versions,
       CAST(count(DISTINCT update_id) AS BIGINT) AS deliveries
FROM d GROUP BY titleId, snapshot_at
HAVING count(DISTINCT (averageRating, numberOfVotes)) >= 2
"""

VOTE_GROWTH = """
WITH d AS (SELECT DISTINCT * FROM rating_updates WHERE numberOfVotes IS NOT NULL),
ends AS (
  SELECT titleId,
         arg_min(numberOfVotes, (snapshot_at, -epoch_us(received_at), -update_id)) AS first_votes,
         arg_max(numberOfVotes, (snapshot_at, received_at, update_id)) AS last_votes,
         CAST(count(DISTINCT update_id) AS BIGINT) AS snapshots
  FROM d GROUP BY titleId)
SELECT titleId, first_votes, last_votes, last_votes - first_votes AS gained, snapshots FROM ends
"""

# Raw dump lines: data lines with the trailing carriage return cut.
_DATA_LINES = r"""
WITH data AS (
  SELECT line_id, dump, file, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM dump_lines
  WHERE line_no > 0 AND regexp_replace(line, '\r$', '') <> '')
"""

_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"
_INTEGER = r"'^[+-]?[0-9]+$'"


def _num(expr: str, integral: bool) -> str:
    pattern = _INTEGER if integral else _DECIMAL
    target = "BIGINT" if integral else "DOUBLE"
    return f"CASE WHEN regexp_matches(nullif({expr}, ''), {pattern}) THEN TRY_CAST({expr} AS {target}) END"


def _text(i: int) -> str:
    return f"nullif(f[{i}], '')"


SCAN_RATINGS = (
    _DATA_LINES
    + f"SELECT {_text(1)} AS titleId, {_num('f[2]', False)} AS averageRating, "
    + f"{_num('f[3]', True)} AS numberOfVotes FROM data WHERE file = 'ratings'"
)

_TITLES_FIELDS = ", ".join(
    f"{_text(i + 1)} AS {c}"
    for i, c in enumerate(
        [
            "titleId",
            "titleType",
            "primaryTitle",
            "originalTitle",
            "isAdult",
            "startYear",
            "endYear",
            "runtimeMinutes",
            "genres",
        ]
    )
)

SCAN_TITLES = _DATA_LINES + f"SELECT {_TITLES_FIELDS} FROM data WHERE file = 'titles'"

SCAN_CREW = (
    _DATA_LINES
    + f"SELECT {_text(1)} AS titleId, {_text(2)} AS directorIds, {_text(3)} AS writerIds "
    + "FROM data WHERE file = 'crew'"
)

SCAN_PRINCIPALS = (
    _DATA_LINES
    + f"SELECT {_text(1)} AS titleId, CAST({_num('f[2]', True)} AS INTEGER) AS ordering, "
    + f"{_text(3)} AS principalId, {_text(4)} AS category, {_text(5)} AS job, {_text(6)} AS characters "
    + "FROM data WHERE file = 'principals'"
)

SCAN_NAMES = (
    _DATA_LINES
    + "SELECT "
    + ", ".join(
        f"{_text(i + 1)} AS {c}"
        for i, c in enumerate(
            ["personId", "primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles"]
        )
    )
    + " FROM data WHERE file = 'names'"
)

DUMP_TO_TABLES = (
    _DATA_LINES
    + f"SELECT dump, {_text(1)} AS titleId, {_num('f[2]', False)} AS averageRating, "
    + f"{_num('f[3]', True)} AS numberOfVotes FROM data WHERE file = 'ratings'"
)

STORED_DUMP_TITLES = _DATA_LINES + f"SELECT dump, {_TITLES_FIELDS} FROM data WHERE file = 'titles'"


def _bad(expr: str, integral: bool) -> str:
    pattern = _INTEGER if integral else _DECIMAL
    return rf"({expr} IS NOT NULL AND {expr} <> '' AND {expr} <> '\N' AND NOT regexp_matches({expr}, {pattern}))"


DUMP_LINE_VALIDATION = (
    _DATA_LINES
    + f""",
reasons AS (
  SELECT line_id, dump, file, line_no, 'field_count' AS reason FROM data
  WHERE len(f) <> CASE file WHEN 'ratings' THEN 3 WHEN 'crew' THEN 3 WHEN 'principals' THEN 6
                            WHEN 'names' THEN 6 WHEN 'titles' THEN 9 END
  UNION ALL
  SELECT line_id, dump, file, line_no, 'bad_number' FROM data
  WHERE (file = 'ratings' AND ({_bad('f[2]', False)} OR {_bad('f[3]', True)}))
     OR (file = 'principals' AND {_bad('f[2]', True)})
  UNION ALL
  SELECT line_id, dump, file, line_no, 'open_quote' FROM data
  WHERE len(list_filter(f, lambda x: prefix(x, '"') AND NOT suffix(x, '"'))) > 0)
SELECT * FROM reasons"""
)

DUMP_QUARANTINE_COUNTS = (
    "WITH q AS ("
    + DUMP_LINE_VALIDATION
    + ") SELECT file, reason, CAST(count(*) AS BIGINT) AS lines FROM q GROUP BY file, reason"
)

FILTER_TITLE_TYPE = "SELECT * FROM titles WHERE titleType = 'movie'"

FILTER_MIN_VOTES = "SELECT * FROM ratings WHERE numberOfVotes >= 50"

JOIN_TITLES_RATINGS = """
SELECT t.*, r.averageRating, r.numberOfVotes FROM titles t JOIN ratings r ON t.titleId = r.titleId
"""

JOIN_PRINCIPALS = _SCORED + """
SELECT s.titleId, p.principalId AS personId FROM scored s JOIN principals p ON s.titleId = p.titleId"""

JOIN_CREW = _SCORED + """
SELECT s.titleId, c.directorIds, c.writerIds FROM scored s JOIN crew c ON s.titleId = c.titleId"""

JOIN_ROLE_COUNTS = PERSON_CREDIT_COUNTS

JOIN_NAMES = (
    _SCORED
    + credit_rows_ctes("scored")
    + """
SELECT c.personId, pe.primaryName AS name, c.totalCredits, c.directorCredits, c.writerCredits,
       c.principalCredits
FROM counts c JOIN people pe ON c.personId = pe.personId"""
)

SORT_CREDITS = (
    _SCORED
    + credit_rows_ctes("scored")
    + """
SELECT CAST(row_number() OVER (ORDER BY c.totalCredits DESC, pe.primaryName ASC NULLS FIRST, c.personId,
            c.directorCredits, c.writerCredits, c.principalCredits) AS INTEGER) AS position,
       pe.primaryName AS name, c.totalCredits, c.directorCredits, c.writerCredits, c.principalCredits
FROM counts c JOIN people pe ON c.personId = pe.personId
ORDER BY position"""
)

CATALOGUE_CREDITS = f"""
WITH each AS (
  SELECT unnest({_tokens('directorIds')}) AS personId, 1 AS directed, 0 AS written, 0 AS billed FROM crew
  UNION ALL SELECT unnest({_tokens('writerIds')}), 0, 1, 0 FROM crew
  UNION ALL SELECT principalId, 0, 0, 1 FROM principals WHERE principalId IS NOT NULL)
SELECT personId, CAST(sum(directed) AS BIGINT) AS directed, CAST(sum(written) AS BIGINT) AS written,
       CAST(sum(billed) AS BIGINT) AS billed
FROM each GROUP BY personId
"""

# Ranked titles with their best row, and who did what on each; only people with a people row.
_FILM_PEOPLE = (
    _SCORED
    + f""",
best AS (
  SELECT titleId, min(rank) AS rank, arg_min(rankingValue, rank) AS value, arg_min(coalesce(primaryTitle, '<none>'), rank) AS title
  FROM ranking GROUP BY titleId),
named AS (SELECT personId, min(primaryName) AS name FROM people GROUP BY personId),
did AS (
  SELECT titleId, 'director' AS role, unnest({_tokens('directorIds')}) AS personId FROM crew
  UNION SELECT titleId, 'writer', unnest({_tokens('writerIds')}) FROM crew
  UNION SELECT titleId, category, principalId FROM principals),
film AS (SELECT d.*, b.rank, b.value, b.title, n.name FROM did d JOIN best b USING (titleId) JOIN named n USING (personId))
"""
)

PEOPLE_RANKING = (
    _FILM_PEOPLE
    + """
SELECT role, personId, any_value(name) AS name, count(*) AS movies, sum(value) AS totalValue, avg(value) AS meanValue,
       arg_min(titleId, rank) AS bestTitleId
FROM film WHERE role IS NOT NULL GROUP BY role, personId
"""
)

FILMOGRAPHIES = (
    _FILM_PEOPLE
    + """
SELECT personId, any_value(name) AS name, row_number() OVER (PARTITION BY personId ORDER BY rank) AS position, titleId,
       nullif(any_value(title), '<none>') AS primaryTitle, rank,
       coalesce(list(role ORDER BY role) FILTER (WHERE role IS NOT NULL), []) AS roles
FROM film GROUP BY personId, titleId, rank
"""
)

FREQUENT_COLLABORATORS = (
    _FILM_PEOPLE
    + """,
pair AS (SELECT DISTINCT titleId, personId, rank FROM film)
SELECT a.personId AS personA, b.personId AS personB, count(*) AS titles, arg_min(titleId, a.rank) AS bestTitleId
FROM pair a JOIN pair b USING (titleId) WHERE a.personId < b.personId
GROUP BY ALL HAVING count(*) >= 2
"""
)

COLLABORATION_DISTANCE = (
    _FILM_PEOPLE.replace("WITH", "WITH RECURSIVE", 1)
    + """,
pair AS (SELECT DISTINCT titleId, personId, rank FROM film),
reach AS (
  SELECT personId, 0 AS distance FROM pair WHERE rank = 1
  UNION
  SELECT b.personId, r.distance + 1 FROM reach r JOIN pair a USING (personId) JOIN pair b ON a.titleId = b.titleId
  WHERE r.distance < 12)
SELECT personId, min(distance) AS distance FROM reach GROUP BY personId
"""
)

# The ranking at the end of each feed day.
_DAILY = """
WITH snap AS (SELECT DISTINCT *, CAST(timezone('UTC', snapshot_at) AS DATE) AS since FROM rating_updates),
days AS (SELECT DISTINCT since AS day FROM snap),
latest AS (
  SELECT d.day, s.* FROM days d JOIN snap s ON s.since <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.day, s.titleId ORDER BY snapshot_at DESC, received_at DESC, update_id DESC) = 1),
current AS (
  SELECT day, titleId, averageRating, numberOfVotes FROM latest
  UNION ALL
  SELECT d.day, r.titleId, r.averageRating, r.numberOfVotes FROM days d, ratings r
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.day = d.day AND l.titleId = r.titleId)),
rated AS (SELECT c.*, t.primaryTitle FROM current c JOIN titles t USING (titleId) WHERE t.titleType = 'movie'),
means AS (SELECT day, CAST(sum(numberOfVotes) AS DOUBLE) / count(numberOfVotes) AS m FROM rated GROUP BY day),
scored AS (
  SELECT r.*, (CAST(numberOfVotes AS DOUBLE) / m) * averageRating AS rankingValue
  FROM rated r JOIN means USING (day) WHERE numberOfVotes >= 50),
history AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY rankingValue DESC NULLS LAST, numberOfVotes DESC, titleId,
              averageRating NULLS FIRST, primaryTitle NULLS FIRST) AS INTEGER) AS rank
  FROM scored)
"""

RANKING_HISTORY = _DAILY + "SELECT day, titleId, averageRating, numberOfVotes, primaryTitle, rankingValue, rank FROM history"

TOP20_SPELLS = (
    _DAILY
    + """,
daily AS (SELECT titleId, day, min(rank) AS rank FROM history WHERE rank <= 20 GROUP BY titleId, day),
numbered AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM days),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY titleId ORDER BY day) AS run FROM daily JOIN numbered USING (day))
SELECT titleId, min(day) AS first_day, max(day) AS last_day, count(*) AS days, min(rank) AS best_rank FROM runs GROUP BY titleId, run
"""
)

GENRE_DECADE_REPORT = r"""
WITH rated AS (
  SELECT r.*, t.genres, t.startYear FROM titles t JOIN ratings r ON t.titleId = r.titleId WHERE t.titleType = 'movie'),
scored AS (
  SELECT *, (CAST(numberOfVotes AS DOUBLE) / (SELECT CAST(sum(numberOfVotes) AS DOUBLE) / count(numberOfVotes) FROM rated))
            * averageRating AS rankingValue
  FROM rated WHERE numberOfVotes >= 50),
ranking AS (
  SELECT *, row_number() OVER (ORDER BY rankingValue DESC NULLS LAST, numberOfVotes DESC, titleId) AS rank,
         CASE WHEN regexp_full_match(startYear, '[0-9]{4}') THEN CAST(startYear AS INTEGER) // 10 * 10 END AS decade,
         list_distinct(list_filter(string_split(CASE WHEN genres = '\N' THEN '' ELSE coalesce(genres, '') END, ','), lambda g: g <> '')) AS list
  FROM scored),
each AS (SELECT *, unnest(CASE WHEN len(list) = 0 THEN [NULL] ELSE list END) AS genre FROM ranking)
SELECT genre, decade, count(*) AS movies, CAST(sum(numberOfVotes) AS BIGINT) AS votes,
       avg(averageRating) AS meanRating, arg_min(titleId, rank) AS bestTitleId
FROM each GROUP BY genre, decade
"""

RANKING_EXCLUSIONS = """
SELECT titleId,
       CASE WHEN NOT EXISTS (SELECT 1 FROM titles m WHERE m.titleId = t.titleId AND m.titleType = 'movie') THEN 'not_movie'
            WHEN NOT EXISTS (SELECT 1 FROM ratings r WHERE r.titleId = t.titleId) THEN 'unrated'
            WHEN NOT EXISTS (SELECT 1 FROM ratings r WHERE r.titleId = t.titleId AND r.numberOfVotes IS NOT NULL) THEN 'no_votes'
            ELSE 'few_votes' END AS reason
FROM (SELECT DISTINCT titleId FROM titles) t
WHERE NOT EXISTS (
  SELECT 1 FROM titles m JOIN ratings r ON m.titleId = r.titleId
  WHERE m.titleId = t.titleId AND m.titleType = 'movie' AND r.numberOfVotes >= 50)
"""

RATING_PERIODS = """
WITH one AS (
  SELECT * FROM rating_updates
  QUALIFY row_number() OVER (PARTITION BY titleId, snapshot_at ORDER BY received_at DESC, update_id DESC) = 1),
marked AS (
  SELECT *, row_number() OVER w = 1 OR averageRating IS DISTINCT FROM lag(averageRating) OVER w
            OR numberOfVotes IS DISTINCT FROM lag(numberOfVotes) OVER w AS starts
  FROM one WINDOW w AS (PARTITION BY titleId ORDER BY snapshot_at))
SELECT titleId, averageRating, numberOfVotes, snapshot_at AS valid_from,
       lead(snapshot_at) OVER (PARTITION BY titleId ORDER BY snapshot_at) AS valid_to
FROM marked WHERE starts
"""

SIMILAR_MOVIES = (
    _FILM_PEOPLE
    + """,
pair AS (SELECT DISTINCT titleId, personId, rank FROM film),
size AS (SELECT titleId, count(*) AS n FROM pair GROUP BY titleId),
both_in AS (
  SELECT a.titleId, b.titleId AS similarTitleId, b.rank, count(*) AS shared
  FROM pair a JOIN pair b USING (personId) WHERE a.titleId <> b.titleId GROUP BY ALL),
alike AS (
  SELECT p.*, CAST(shared AS DOUBLE) / (x.n + y.n - shared) AS similarity
  FROM both_in p JOIN size x USING (titleId) JOIN size y ON y.titleId = p.similarTitleId)
SELECT titleId, CAST(row_number() OVER w AS INTEGER) AS position, similarTitleId, shared, similarity
FROM alike WINDOW w AS (PARTITION BY titleId ORDER BY similarity DESC, rank) QUALIFY row_number() OVER w <= 10
"""
)


def _values(kind: str) -> str:
    return rf"coalesce(list(DISTINCT v ORDER BY v) FILTER (WHERE kind = '{kind}' AND v NOT IN ('', '\N')), [])"


TITLE_SEARCH_RECORDS = rf"""
WITH did AS (
  SELECT titleId, 'director' AS role, unnest({_tokens('directorIds')}) AS personId, NULL AS characters FROM crew
  UNION SELECT titleId, 'writer', unnest({_tokens('writerIds')}), NULL FROM crew
  UNION SELECT titleId, category, principalId, characters FROM principals),
played AS (
  SELECT titleId, personId, unnest(json_extract(CASE WHEN json_valid(characters) THEN characters END, '$[*]')) AS item
  FROM did WHERE json_valid(characters) AND characters LIKE '[%'),
facts AS (
  SELECT titleId, personId, 'role' AS kind, role AS v FROM did
  UNION SELECT titleId, personId, 'character', item ->> '$' FROM played WHERE json_type(item) = 'VARCHAR'
  UNION SELECT d.titleId, d.personId, 'name', p.primaryName FROM did d JOIN people p USING (personId)),
entry AS (
  SELECT titleId, struct_pack(personId := personId, names := {_values('name')}, roles := {_values('role')},
                              characters := {_values('character')}) AS person
  FROM facts WHERE personId NOT IN ('', '\N') GROUP BY titleId, personId),
credited AS (SELECT titleId, list(person ORDER BY person.personId) AS people FROM entry GROUP BY titleId),
told AS (
  SELECT titleId, 'name' AS kind, primaryTitle AS v FROM titles
  UNION SELECT titleId, 'name', originalTitle FROM titles
  UNION SELECT titleId, 'type', titleType FROM titles
  UNION SELECT titleId, 'year', startYear FROM titles
  UNION SELECT titleId, 'genre', unnest(string_split(genres, ',')) FROM titles),
about AS (
  SELECT titleId, {_values('name')} AS names, {_values('type')} AS types, {_values('year')} AS years, {_values('genre')} AS genres
  FROM told GROUP BY titleId),
best AS (
  SELECT titleId, numberOfVotes AS votes, averageRating AS rating FROM ratings
  QUALIFY row_number() OVER (PARTITION BY titleId ORDER BY numberOfVotes DESC NULLS LAST, averageRating DESC NULLS LAST) = 1)
SELECT about.*, votes, rating, coalesce(people, []) AS people
FROM about LEFT JOIN best USING (titleId) LEFT JOIN credited USING (titleId)
"""

_TABLE_FIELDS = {
    "ratings": ("titleId", "averageRating", "numberOfVotes"),
    "titles": ("titleId", "titleType", "primaryTitle"),
}
_FIELD_NUMBERS = {
    "averageRating": _num("f[2]", False),
    "numberOfVotes": _num("f[3]", True),
}


def _refreshed(table: str) -> str:
    fields = ", ".join(f"{_FIELD_NUMBERS.get(c, _text(i + 1))} AS {c}" for i, c in enumerate(_TABLE_FIELDS[table]))
    return f"""
new_{table} AS (SELECT {fields} FROM fit WHERE file = '{table}' QUALIFY dump = max(dump) OVER (PARTITION BY f[1])),
{table} AS (
  SELECT {', '.join(_TABLE_FIELDS[table])} FROM main.{table} WHERE titleId NOT IN (SELECT titleId FROM new_{table})
  UNION ALL SELECT * FROM new_{table})"""


# The ranking on titles and ratings in which the newest dump that names an id replaces its rows.
CATALOGUE_REFRESH = (
    DUMP_LINE_VALIDATION.removesuffix("SELECT * FROM reasons")
    + ", fit AS (SELECT * FROM data WHERE f[1] <> '' AND line_id NOT IN (SELECT line_id FROM reasons)),"
    + _refreshed("ratings")
    + ","
    + _refreshed("titles")
    + ","
    + SCORED_CTES
    + "SELECT * FROM ranking ORDER BY rank"
)
