"""Jobs over the member rating lines and the member list.

``rating_lines`` holds headerless ``fromUserId,toUserId,rating`` text lines;
``member_lines`` holds headerless ``id,name`` lines. Both are validated
with column expressions; invalid lines are set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchkit.operators.influence import influence
from watchkit.runtime import read_table, work_path
from watchkit.sources import jsontext, members, ratings
from watchkit.sources.files import describe, gzip_text_lines
from watchkit.sources.sinks import write_table

#: The member who gives the most ratings in the sample data; the default
#: for single-member lookups.
DEFAULT_MEMBER = 10007


def _rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines")


def _classified_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.classify_rating_lines(_rating_lines(spark, data_dir))


def _member_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_lines")


#: DuckDB: rating lines split into trimmed fields and validated.
RATING_FIELDS_CTE = r"""
WITH f AS (
    SELECT line, string_split(line, ',') AS parts FROM rating_lines
), t AS (
    SELECT line, len(parts) AS n,
           trim(parts[1], ' ' || chr(9) || chr(13)) AS a,
           trim(parts[2], ' ' || chr(9) || chr(13)) AS b,
           trim(parts[3], ' ' || chr(9) || chr(13)) AS c
    FROM f
), typed AS (
    SELECT line, n,
           CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS from_id,
           CASE WHEN regexp_full_match(b, '[+-]?[0-9]+') THEN TRY_CAST(b AS BIGINT) END AS to_id,
           CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(c AS DOUBLE) END AS rating
    FROM t
), classified AS (
    SELECT line, from_id AS fromUserId, to_id AS toUserId, rating,
           CASE WHEN n < 3 THEN 'fields'
                WHEN from_id IS NULL OR to_id IS NULL THEN 'id'
                WHEN rating IS NULL OR isinf(rating) OR isnan(rating) THEN 'rating' END AS reason
    FROM typed
), valid AS (
    SELECT fromUserId, toUserId, rating FROM classified WHERE reason IS NULL
)
"""


#: Fields of a rating as JSON, for input that has no valid line to infer them from.
RATING_JSON_FIELDS = [("fromUserId", "bigint"), ("rating", "double"), ("toUserId", "bigint")]


def rating_csv_typed_scan(
    spark: SparkSession, data_dir: str, quarantine: str | None = None, strict: bool = False
) -> DataFrame:
    """Valid rating lines as typed ``fromUserId, toUserId, rating`` rows.

    Invalid lines are written to the new folder ``quarantine`` if one is
    given. With ``strict`` the first invalid line fails the job instead.
    """
    if strict:
        return ratings.strict_ratings(read_table(spark, data_dir, "rating_lines"))
    classified = _classified_ratings(spark, data_dir)
    if quarantine is not None:
        write_table(ratings.rejected_lines(classified), quarantine)
    return ratings.typed_ratings(classified)


RATING_CSV_TYPED_SCAN_SQL = RATING_FIELDS_CTE + "SELECT fromUserId, toUserId, rating FROM valid"


def rating_files_typed_scan(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Valid ratings from rating line files at ``path``, plain or gzip-compressed.

    Spark picks the codec from the file extension. A gzip file cannot be
    split, so each is read whole by one task; the lines are spread over
    ``partitions`` tasks (default: the shuffle partitions) before they are
    parsed, so one large archive does not leave the rest of the job serial.
    """
    return ratings.typed_ratings(ratings.classify_rating_lines(gzip_text_lines(spark, path, partitions)))


def rating_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rating lines, exactly as stored, with the first reason they fail."""
    return ratings.rejected_lines(_classified_ratings(spark, data_dir))


RATING_LINE_QUARANTINE_SQL = RATING_FIELDS_CTE + "SELECT line, reason FROM classified WHERE reason IS NOT NULL"


def rating_json_reencode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid rating as one compact JSON object text."""
    return ratings.ratings_to_json(rating_csv_typed_scan(spark, data_dir))


RATING_JSON_REENCODE_SQL = RATING_FIELDS_CTE + """
SELECT '{"fromUserId":' || fromUserId || ',"toUserId":' || toUserId || ',"rating":' ||
       CASE WHEN rating = floor(rating) THEN CAST(CAST(rating AS BIGINT) AS VARCHAR) ELSE CAST(rating AS VARCHAR) END
       || '}' AS json
FROM valid
"""


def rating_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schema inferred from the JSON-encoded ratings, one row per field."""
    texts = rating_json_reencode(spark, data_dir)
    fields = jsontext.infer_flat_schema(texts) or RATING_JSON_FIELDS
    jsontext.parse_json_texts(texts, fields).createOrReplaceTempView("rating_json")
    return describe(spark, "rating_json")


def most_active_raters_report(
    spark: SparkSession, data_dir: str, k: int = 10, output: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """The whole ETL job: rating lines to the k most active raters, written as Parquet.

    Steps: parse the lines (invalid ones written to a quarantine table),
    re-encode the rows as JSON and read them back under the inferred schema,
    expose them as the SQL view ``ratings``, rank raters by number of ratings
    (ties by smaller id) and write the result to a new Parquet folder; the
    write fails if the folder exists. Returns the written rows.
    """
    classified = _classified_ratings(spark, data_dir)
    write_table(ratings.rejected_lines(classified), quarantine or work_path(spark, "rating_quarantine"))
    texts = ratings.ratings_to_json(ratings.typed_ratings(classified))
    fields = jsontext.infer_flat_schema(texts) or RATING_JSON_FIELDS
    jsontext.parse_json_texts(texts, fields).createOrReplaceTempView("ratings")
    top = spark.sql(
        f"""SELECT fromUserId, count(*) AS ct FROM ratings
            GROUP BY fromUserId ORDER BY ct DESC, fromUserId ASC LIMIT {int(k)}"""
    )
    path = output or work_path(spark, "most_active_raters")
    write_table(top, path)
    return spark.read.parquet(path)


MOST_ACTIVE_RATERS_REPORT_SQL = RATING_FIELDS_CTE + """
SELECT fromUserId, count(*) AS ct FROM valid GROUP BY fromUserId ORDER BY ct DESC, fromUserId LIMIT 10
"""


def rater_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rater: ratings given, distinct members rated, mean and spread of ratings."""
    rows = rating_csv_typed_scan(spark, data_dir)
    return rows.groupBy("fromUserId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("toUserId").alias("n_targets"),
        F.avg("rating").alias("avg_rating"),
        F.stddev_pop("rating").alias("rating_stddev"),
    )


RATER_ACTIVITY_STATS_SQL = RATING_FIELDS_CTE + """
SELECT fromUserId, count(*) AS n_ratings, count(DISTINCT toUserId) AS n_targets,
       avg(rating) AS avg_rating, stddev_pop(rating) AS rating_stddev
FROM valid GROUP BY fromUserId
"""


def member_ratings_lookup(spark: SparkSession, data_dir: str, member: int = DEFAULT_MEMBER) -> DataFrame:
    """Every rating given by one member."""
    rows = rating_csv_typed_scan(spark, data_dir)
    return rows.where(F.col("fromUserId") == F.lit(int(member))).select("toUserId", "rating")


MEMBER_RATINGS_LOOKUP_SQL = RATING_FIELDS_CTE + "SELECT toUserId, rating FROM valid WHERE fromUserId = 10007"


# ---------------------------------------------------------------------------
# Members.
# ---------------------------------------------------------------------------

#: DuckDB: member lines validated.
MEMBER_FIELDS_CTE = r"""
WITH f AS (
    SELECT line, string_split(line, ',') AS parts FROM member_lines
), classified AS (
    SELECT line,
           CASE WHEN regexp_full_match(regexp_replace(parts[1], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                THEN TRY_CAST(regexp_replace(parts[1], '^\s+|\s+$', '', 'g') AS INTEGER) END AS id,
           parts[2] AS name, len(parts) AS n
    FROM f
), judged AS (
    SELECT line, id, name, CASE WHEN n < 2 THEN 'fields' WHEN id IS NULL THEN 'id' END AS reason FROM classified
), members AS (
    SELECT id, name FROM judged WHERE reason IS NULL
)
"""


def member_table_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quarantine: str | None = None,
    view: str = "members",
) -> DataFrame:
    """The whole load job: member lines to a typed member table.

    Invalid lines are written to a quarantine table with their text and
    reason, the typed rows are written as Parquet and registered as the SQL
    view ``view``. Returns the typed table as written.
    """
    classified = members.classify_member_lines(_member_lines(spark, data_dir))
    write_table(members.rejected_members(classified), quarantine or work_path(spark, "member_quarantine"))
    path = output or work_path(spark, "members")
    write_table(members.typed_members(classified), path)
    table = spark.read.parquet(path)
    table.createOrReplaceTempView(view)
    return table


MEMBER_TABLE_LOAD_SQL = MEMBER_FIELDS_CTE + "SELECT id, name FROM members"


def member_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member lines the load rejects, exactly as stored, with the reason."""
    return members.rejected_members(members.classify_member_lines(_member_lines(spark, data_dir)))


MEMBER_LINE_QUARANTINE_SQL = MEMBER_FIELDS_CTE + "SELECT line, reason FROM judged WHERE reason IS NOT NULL"


def member_sql_preview(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """The ``n`` members with the smallest id (ties by name), queried through SQL."""
    members.typed_members(members.classify_member_lines(_member_lines(spark, data_dir))).createOrReplaceTempView(
        "members_preview"
    )
    return spark.sql(f"SELECT id, name FROM members_preview ORDER BY id ASC, name ASC LIMIT {int(n)}")


MEMBER_SQL_PREVIEW_SQL = MEMBER_FIELDS_CTE + "SELECT id, name FROM members ORDER BY id, name LIMIT 4"


def most_active_raters_named(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most active raters, ranked, with their member names."""
    rows = rating_csv_typed_scan(spark, data_dir)
    top = rows.groupBy("fromUserId").agg(F.count(F.lit(1)).alias("ct")).orderBy(
        F.desc("ct"), F.asc("fromUserId")
    ).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("ct"), F.asc("fromUserId"))))
    typed = members.typed_members(members.classify_member_lines(_member_lines(spark, data_dir)))
    # ``ranked`` has at most k rows, so it is the broadcast side: members are
    # first cut down to the ranked ids, then reduced to one name per id.
    keys = F.broadcast(ranked.select(F.col("fromUserId").alias("_id")))
    names = members.member_names(typed.join(keys, F.col("id").cast("bigint") == F.col("_id"), "left_semi"))
    named = ranked.join(F.broadcast(names), F.col("fromUserId") == F.col("id").cast("bigint"), "left")
    return named.select(F.col("rank").cast("int"), "fromUserId", "name", "ct")


MOST_ACTIVE_RATERS_NAMED_SQL = RATING_FIELDS_CTE + """
, top AS (
    SELECT fromUserId, count(*) AS ct FROM valid GROUP BY fromUserId ORDER BY ct DESC, fromUserId LIMIT 10
), mf AS (
    SELECT string_split(line, ',') AS parts FROM member_lines
), mem AS (
    SELECT TRY_CAST(regexp_replace(parts[1], '^\\s+|\\s+$', '', 'g') AS INTEGER) AS id, parts[2] AS name
    FROM mf
    WHERE len(parts) >= 2 AND regexp_full_match(regexp_replace(parts[1], '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
)
SELECT CAST(row_number() OVER (ORDER BY ct DESC, fromUserId) AS INTEGER) AS rank, fromUserId,
       (SELECT max(name) FROM mem WHERE mem.id = top.fromUserId) AS name, ct
FROM top
"""


def member_influence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every member by the ratings they receive, those of highly scored members counting more.

    A member passes their score on to the members they rate, in proportion to
    their mean rating of each. Ratings of oneself and means of 0 or less do not
    count. Each score lies within 0.1 % of the exact solution.
    """
    rated = rating_csv_typed_scan(spark, data_dir).where("fromUserId <> toUserId")
    means = rated.groupBy(F.col("fromUserId").alias("a"), F.col("toUserId").alias("b")).agg(F.avg("rating").alias("weight"))
    names = member_table_load(spark, data_dir).groupBy(F.col("id").cast("bigint").alias("id")).agg(F.max("name").alias("name"))
    scores = influence(means.where("weight > 0").checkpoint())
    return scores.join(names, "id", "left").select(F.col("id").alias("member_id"), "name", "score")
