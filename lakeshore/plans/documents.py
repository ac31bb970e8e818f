"""Jobs over the fetched entity, species and generation documents.

Every job decodes bodies inside the scan's projection (`from_json` with
VARIANT leaves), so decoding is a map-only step that runs where the data is
read. Picking the latest fetch of a URL is a hash or sort aggregate with
map-side partial aggregation: a URL fetched many times (a hot key) collapses
to one row per task before the shuffle, so no task ever holds all fetches of
one URL. Links are followed with equi-joins whose sizes Spark checks at run
time (adaptive execution picks broadcast for the tiny generation table and a
sort-merge join, with skew splitting, for the rest). Empty links, the one
value that could make a join key hot, never enter a join.

The `*_SQL` constants state the same results in SQL over the tables
registered as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import json_docs as J
from lakeshore.tables import (
    CREATURE_DOCS,
    GENERATION_DOCS,
    MEASURES,
    SPECIES_DOCS,
    STAT_NAMES,
    read_table,
)
from lakeshore.workspace import fresh_dir

ENTITY_COLUMNS = [
    "doc_id",
    "listing_id",
    "page_offset",
    "url",
    "status",
    "fetched_at",
    "parsed",
    "id_ok",
    "entity_id",
    "name",
    "weight",
    "height",
    "species_url",
    "types",
    "stats",
]


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def array_length(arr: Column | str) -> Column:
    """Number of elements, null for a null array."""
    arr = F.col(arr) if isinstance(arr, str) else arr
    return F.when(arr.isNotNull(), F.size(arr)).cast("int")


def decode_entities(docs: DataFrame) -> DataFrame:
    """Decode entity fetches; typed fields are null unless the fetch parsed.

    `parsed` means a 2xx status and a JSON object body. `types` holds the
    type names in entry order, `stats` the (name, base_stat) entries.
    """
    bodies = docs.withColumn("_d", J.decode_object(F.col("body"), J.ENTITY_FIELDS))
    parsed = J.usable("status", F.col("_d"))
    fields = J.entity_fields(F.col("_d"))
    typed = {"parsed": parsed}
    typed.update({k: F.when(parsed, v) for k, v in fields.items()})
    typed["id_ok"] = parsed & F.coalesce(fields["id_ok"], F.lit(False))
    keep = [c for c in docs.columns if c != "body"]
    return J.evaluate_once(bodies, keep, typed)


def entity_docs(spark: SparkSession, root: str) -> DataFrame:
    """Every entity fetch with its decoded fields (the body itself is dropped)."""
    return decoded(read_table(spark, root, CREATURE_DOCS))


def decoded(docs: DataFrame) -> DataFrame:
    fetches = docs.select("doc_id", "listing_id", "page_offset", "url", "status", "fetched_at", "body")
    return decode_entities(fetches).select(*ENTITY_COLUMNS)


def missing_measures(stats: Column) -> Column:
    """The required stat names that no entry of `stats` carries, in declared order."""
    names = F.transform(F.coalesce(stats, F.array()), lambda s: s["name"])
    required = F.array(*[F.lit(n) for n in STAT_NAMES])
    return F.filter(required, lambda n: ~F.array_contains(names, n))


def measure_value(stats: Column, stat_name: str) -> Column:
    """base_stat of the last entry named `stat_name`; 0 when null or absent."""
    last = F.try_element_at(F.filter(stats, lambda s: s["name"] == F.lit(stat_name)), F.lit(-1))
    return F.coalesce(last["base_stat"], F.lit(0))


def with_measures(df: DataFrame) -> DataFrame:
    return df.withColumns({m: measure_value(F.col("stats"), n) for m, n in zip(MEASURES, STAT_NAMES)})


def checked_entities(spark: SparkSession, root: str) -> DataFrame:
    """Entity fetches with `missing` measure names and `valid` (parsed, integer id, all six)."""
    return checked(read_table(spark, root, CREATURE_DOCS))


def checked(docs: DataFrame) -> DataFrame:
    docs = decoded(docs).withColumn("missing", F.when(F.col("parsed"), missing_measures(F.col("stats"))))
    return docs.withColumn("valid", F.col("id_ok") & F.coalesce(array_length("missing") == 0, F.lit(False)))


def decode_entity_docs(spark: SparkSession, root: str) -> DataFrame:
    """One row per entity fetch: whether it parsed, and its typed top-level fields."""
    return entity_docs(spark, root).select(
        "doc_id",
        "parsed",
        "id_ok",
        "entity_id",
        "name",
        "weight",
        "height",
        "species_url",
        array_length("types").alias("n_types"),
        array_length("stats").alias("n_stats"),
    )


def filled(df: DataFrame) -> DataFrame:
    """Zero values for missing fields: '' for text, 0 for numbers, 0 for array lengths."""
    return df.withColumns(
        {
            "name": F.coalesce("name", F.lit("")),
            "weight": F.coalesce("weight", F.lit(0)),
            "height": F.coalesce("height", F.lit(0)),
            "species_url": F.coalesce("species_url", F.lit("")),
        }
    )


def fill_entity_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Parsed fetches with an integer id, every missing field given its zero value."""
    docs = entity_docs(spark, root).where("id_ok")
    return filled(docs).select(
        "doc_id",
        "entity_id",
        "name",
        "weight",
        "height",
        "species_url",
        F.coalesce(array_length("types"), F.lit(0)).alias("n_types"),
        F.coalesce(array_length("stats"), F.lit(0)).alias("n_stats"),
    )


def require_measures(spark: SparkSession, root: str) -> DataFrame:
    """For each parsed fetch, the required measure names it lacks, in declared order."""
    return checked_entities(spark, root).where("parsed").select(
        "doc_id", "missing", (F.size("missing") == 0).alias("valid")
    )


def pivot_measures(spark: SparkSession, root: str) -> DataFrame:
    """The six measure columns of each valid document, the last duplicate name winning."""
    docs = checked_entities(spark, root).where("valid")
    return with_measures(docs).select("doc_id", "entity_id", *MEASURES)


def type_entries(df: DataFrame) -> DataFrame:
    """One row per entry of `types` (1-based `entry`, '' for a nameless entry)."""
    return (
        df.select("*", F.posexplode("types").alias("_pos", "_type"))
        .withColumn("entry", (F.col("_pos") + 1).cast("int"))
        .withColumn("type", F.coalesce(F.col("_type"), F.lit("")))
        .drop("_pos", "_type")
    )


def explode_types(spark: SparkSession, root: str) -> DataFrame:
    """One row per type entry of each parsed fetch with an integer id, repeats kept."""
    docs = entity_docs(spark, root).where("id_ok").select("doc_id", "entity_id", "types")
    return type_entries(docs).select("doc_id", "entity_id", "entry", "type")


FLAT_DOC_COLUMNS = [
    "doc_id",
    "entry",
    "entity_id",
    "name",
    "weight",
    "height",
    "type",
    *MEASURES,
    "species_url",
]


def flat_docs(valid: DataFrame) -> DataFrame:
    """Flat rows of already validated entity fetches, one per type entry."""
    return type_entries(with_measures(filled(valid))).select(*FLAT_DOC_COLUMNS)


def flatten_docs(spark: SparkSession, root: str) -> DataFrame:
    """Flat rows of every valid fetch, one per type entry; species not yet resolved."""
    return flat_docs(checked_entities(spark, root).where("valid"))


def latest_usable(df: DataFrame, key: str, order: list[str], keep: list[str], count_name: str = "fetches") -> DataFrame:
    """Per key, the columns `keep` of the latest usable row by `order`, and all rows counted.

    `df` carries a boolean `usable`. The latest row is the max of a struct
    led by the order columns; the aggregate is partial on the map side.
    """
    latest = F.max(F.when(F.col("usable"), F.struct(*order, *keep)))
    agg = df.groupBy(key).agg(latest.alias("_latest"), F.count(F.lit(1)).alias(count_name))
    return agg.where(F.col("_latest").isNotNull()).select(
        key, *[F.col(f"_latest.{c}").alias(c) for c in order + keep if c not in (key,)], count_name
    )


def latest_docs_per_url(spark: SparkSession, root: str) -> DataFrame:
    """The newest usable body of each entity URL, with its number of fetches."""
    docs = read_table(spark, root, CREATURE_DOCS).select("doc_id", "url", "status", "fetched_at", "body")
    docs = docs.withColumn("usable", J.usable("status", J.decode_object(F.col("body"), [])))
    return latest_usable(docs, "url", ["fetched_at", "doc_id"], ["body"]).select(
        "url", "doc_id", "fetched_at", "body", "fetches"
    )


def generations(spark: SparkSession, root: str) -> DataFrame:
    """Usable generation documents: url and id (0 when the body has no integer id).

    The table is one row per generation and does not grow with the data.
    """
    gens = read_table(spark, root, GENERATION_DOCS).select("url", "status", "body")
    d = J.decode_object(F.col("body"), J.GENERATION_FIELDS)
    gens = J.evaluate_once(
        gens.withColumn("_d", d),
        [F.col("url").alias("generation_url")],
        {
            "usable": J.usable("status", F.col("_d")),
            "generation": F.coalesce(J.json_int(F.col("_d")["id"]), F.lit(0)),
        },
    )
    return gens.where("usable").drop("usable")


def species_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest usable fetch of each species URL: fetch_id, species id, generation link, fetches."""
    docs = read_table(spark, root, SPECIES_DOCS).select("fetch_id", "url", "status", "fetched_at", "body")
    d = J.decode_object(F.col("body"), J.SPECIES_FIELDS)
    docs = docs.withColumn("_d", d).select(
        "fetch_id",
        "url",
        "fetched_at",
        J.usable("status", F.col("_d")).alias("usable"),
        J.json_long(F.col("_d")["id"]).alias("species_id"),
        J.json_field_string(F.col("_d")["generation"], "$.url").alias("generation_url"),
    )
    return latest_usable(docs, "url", ["fetched_at", "fetch_id"], ["species_id", "generation_url"])


def resolved_species(spark: SparkSession, root: str) -> DataFrame:
    """Each fetched species URL with its generation link and the generation it reaches."""
    return species_latest(spark, root).join(generations(spark, root), "generation_url", "left")


def species_dimension_rows(spark: SparkSession, root: str) -> DataFrame:
    return resolved_species(spark, root).select(
        "url", "fetch_id", "species_id", "fetches", "generation_url", "generation"
    )


def species_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The species dimension, written as a Parquet table and read back for joins."""
    path = fresh_dir(spark, "species_dimension")
    species_dimension_rows(spark, root).write.parquet(path)
    return spark.read.parquet(path)


def species_links(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-empty species links of usable entity fetches."""
    docs = entity_docs(spark, root).where(F.col("parsed") & (F.col("species_url") != ""))
    return docs.select("species_url").distinct()


def resolve_generation(spark: SparkSession, root: str) -> DataFrame:
    """Each species link followed to a generation id, or null where a hop fails."""
    species = resolved_species(spark, root).select(
        F.col("url").alias("species_url"), "generation_url", "generation"
    )
    return (
        species_links(spark, root)
        .join(species, "species_url", "left")
        .select("species_url", "generation_url", "generation", F.col("generation").isNotNull().alias("resolved"))
    )


def failed_hop(species_url: Column, species_found: Column, generation: Column) -> Column:
    """Which hop of an entity's species link fails, null when it resolves."""
    return (
        F.when(species_url == "", "link")
        .when(~species_found, "species")
        .when(generation.isNull(), "generation")
    )


def broken_species_links(spark: SparkSession, root: str) -> DataFrame:
    """Entities whose species link is missing or does not reach a generation."""
    pairs = (
        entity_docs(spark, root)
        .where("id_ok")
        .select("entity_id", F.coalesce("species_url", F.lit("")).alias("species_url"))
        .distinct()
    )
    species = resolved_species(spark, root).select(
        F.col("url").alias("species_url"),
        F.col("generation_url").isNotNull().alias("species_found"),
        "generation",
    )
    # Empty links fail at the first hop and stay out of the join.
    empty = pairs.where(F.col("species_url") == "").select(
        "entity_id", "species_url", F.lit("link").alias("failed_hop")
    )
    linked = pairs.where(F.col("species_url") != "").join(species, "species_url", "left")
    linked = linked.select(
        "entity_id",
        "species_url",
        failed_hop(F.col("species_url"), F.coalesce("species_found", F.lit(False)), F.col("generation")).alias(
            "failed_hop"
        ),
    ).where(F.col("failed_hop").isNotNull())
    return empty.unionByName(linked)


def fetch_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Entity fetches per UTC day and status, with unparsable and empty bodies counted."""
    docs = read_table(spark, root, CREATURE_DOCS).select("status", "fetched_at", "body")
    parses = J.parses(J.decode_object(F.col("body"), []))
    return docs.groupBy(utc_day("fetched_at").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(~F.coalesce(parses, F.lit(False)), 1)).alias("unparsable"),
        F.count(F.when(F.col("body") == "", 1)).alias("empty_bodies"),
    )


def quarantine_reason(df: DataFrame) -> Column:
    """The first check an entity fetch fails, null when it can become flat rows."""
    return (
        F.when(~F.col("status").between(200, 299), "http_status")
        .when(~F.col("parsed"), "unparsable")
        .when(~F.col("id_ok"), "bad_id")
        .when(~F.col("valid"), "missing_measures")
        .when(~F.coalesce(F.col("resolved"), F.lit(False)), "species_unresolved")
    )


def checked_with_species(spark: SparkSession, root: str) -> DataFrame:
    """Checked entity fetches with `resolved` (species link reaches a generation) and `generation`."""
    docs = checked_entities(spark, root)
    species = resolved_species(spark, root).select(F.col("url").alias("species_url"), "generation")
    linked = docs.where(F.col("valid") & (F.col("species_url") != ""))
    rest = docs.where(~(F.col("valid") & F.coalesce(F.col("species_url") != "", F.lit(False))))
    joined = linked.join(species, "species_url", "left")
    rest = rest.withColumn("generation", F.lit(None).cast("int"))
    both = joined.unionByName(rest)
    return both.withColumn("resolved", F.col("generation").isNotNull())


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    checked = checked_with_species(spark, root)
    return checked.select("doc_id", "url", "status", quarantine_reason(checked).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def quarantine_docs(spark: SparkSession, root: str) -> DataFrame:
    """Split entity fetches into quarantined rows and flat rows, writing both.

    The checks run once; their result is written to a staging table, from
    which the quarantine table (doc_id, url, status, reason) and the flat rows
    of the passing fetches are written side by side. Returns the quarantine
    table as read back.
    """
    checked = checked_with_species(spark, root)
    staged_path = fresh_dir(spark, "quarantine_docs-checked")
    checked.withColumn("reason", quarantine_reason(checked)).drop("missing").write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    out = fresh_dir(spark, "quarantine_docs")
    staged.where(F.col("reason").isNotNull()).select("doc_id", "url", "status", "reason").write.parquet(
        f"{out}/quarantine"
    )
    good = staged.where(F.col("reason").isNull())
    flat = type_entries(with_measures(filled(good))).select(*FLAT_DOC_COLUMNS, "generation")
    flat.write.parquet(f"{out}/flat")
    return spark.read.parquet(f"{out}/quarantine")


# SQL statements of the same results. `entity_docs` decodes entity fetches
# with DuckDB's JSON functions; each statement builds on it.

_INT = "('BIGINT', 'UBIGINT')"


def _int32(doc: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({doc}, '{path}') IN {_INT} "
        f"THEN TRY_CAST(TRY_CAST(json_extract_string({doc}, '{path}') AS HUGEINT) AS INTEGER) END"
    )


def _int64(doc: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({doc}, '{path}') IN {_INT} "
        f"THEN TRY_CAST(TRY_CAST(json_extract_string({doc}, '{path}') AS HUGEINT) AS BIGINT) END"
    )


def _str(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN json_extract_string({doc}, '{path}') END"


def _usable(table: str) -> str:
    return (
        f"SELECT *, CASE WHEN status BETWEEN 200 AND 299 AND json_valid(body) "
        f"AND json_type(body) = 'OBJECT' THEN body END AS j FROM {table}"
    )


_STAT_LIST = "[" + ", ".join(f"'{n}'" for n in STAT_NAMES) + "]"

ENTITY_DOCS_SQL = f"""
WITH c AS ({_usable('creature_docs')}),
e0 AS (
  SELECT doc_id, listing_id, page_offset, url, status, fetched_at, j IS NOT NULL AS parsed,
         {_int32('j', '$.id')} AS entity_id,
         {_str('j', '$.name')} AS name,
         {_int32('j', '$.weight')} AS weight,
         {_int32('j', '$.height')} AS height,
         {_str('j', '$.species.url')} AS species_url,
         CASE WHEN json_type(j, '$.types') = 'ARRAY' THEN
           list_transform(CAST(json_extract(j, '$.types') AS JSON[]), lambda t: {_str('t', '$.type.name')}) END AS types,
         CASE WHEN json_type(j, '$.stats') = 'ARRAY' THEN
           list_transform(CAST(json_extract(j, '$.stats') AS JSON[]),
                          lambda s: {{'name': {_str('s', '$.stat.name')}, 'base_stat': {_int32('s', '$.base_stat')}}}) END AS stats
  FROM c),
e AS (
  SELECT *, entity_id IS NOT NULL AS id_ok,
         CASE WHEN parsed THEN list_filter({_STAT_LIST},
              lambda n: NOT list_contains(list_transform(coalesce(stats, []), lambda s: s.name), n)) END AS missing
  FROM e0),
v AS (SELECT *, id_ok AND len(missing) = 0 AS valid FROM e)"""

DECODE_ENTITY_DOCS_SQL = f"""{ENTITY_DOCS_SQL}
SELECT doc_id, parsed, id_ok, entity_id, name, weight, height, species_url,
       CAST(len(types) AS INTEGER) AS n_types, CAST(len(stats) AS INTEGER) AS n_stats
FROM e"""

FILL_ENTITY_DEFAULTS_SQL = f"""{ENTITY_DOCS_SQL}
SELECT doc_id, entity_id, coalesce(name, '') AS name, coalesce(weight, 0) AS weight,
       coalesce(height, 0) AS height, coalesce(species_url, '') AS species_url,
       CAST(coalesce(len(types), 0) AS INTEGER) AS n_types, CAST(coalesce(len(stats), 0) AS INTEGER) AS n_stats
FROM e WHERE id_ok"""

REQUIRE_MEASURES_SQL = f"""{ENTITY_DOCS_SQL}
SELECT doc_id, missing, len(missing) = 0 AS valid FROM e WHERE parsed"""

_PIVOT = ", ".join(
    f"coalesce(list_filter(stats, lambda s: s.name = '{n}')[-1].base_stat, 0) AS {m}" for m, n in zip(MEASURES, STAT_NAMES)
)

PIVOT_MEASURES_SQL = f"""{ENTITY_DOCS_SQL}
SELECT doc_id, entity_id, {_PIVOT} FROM v WHERE valid"""

EXPLODE_TYPES_SQL = f"""{ENTITY_DOCS_SQL}
SELECT doc_id, entity_id, CAST(u.entry AS INTEGER) AS entry, coalesce(types[u.entry], '') AS type
FROM e, (SELECT unnest(range(1, len(e.types) + 1)) AS entry) u
WHERE id_ok"""

FLATTEN_DOCS_SQL = f"""{ENTITY_DOCS_SQL}
SELECT doc_id, CAST(u.entry AS INTEGER) AS entry, entity_id, coalesce(name, '') AS name,
       coalesce(weight, 0) AS weight, coalesce(height, 0) AS height, coalesce(types[u.entry], '') AS type,
       {_PIVOT}, coalesce(species_url, '') AS species_url
FROM v, (SELECT unnest(range(1, len(v.types) + 1)) AS entry) u
WHERE valid"""

LATEST_DOCS_PER_URL_SQL = f"""
WITH c AS ({_usable('creature_docs')})
SELECT url, arg_max(doc_id, (fetched_at, doc_id)) FILTER (WHERE j IS NOT NULL) AS doc_id,
       max(fetched_at) FILTER (WHERE j IS NOT NULL) AS fetched_at,
       arg_max(body, (fetched_at, doc_id)) FILTER (WHERE j IS NOT NULL) AS body,
       count(*) AS fetches
FROM c GROUP BY url HAVING count(j) > 0"""

SPECIES_SQL = f"""
WITH s AS ({_usable('species_docs')}),
sl AS (
  SELECT url, count(*) AS fetches,
         arg_max(fetch_id, (fetched_at, fetch_id)) FILTER (WHERE j IS NOT NULL) AS fetch_id,
         arg_max({_int64('j', '$.id')}, (fetched_at, fetch_id)) FILTER (WHERE j IS NOT NULL) AS species_id,
         arg_max({_str('j', '$.generation.url')}, (fetched_at, fetch_id)) FILTER (WHERE j IS NOT NULL) AS generation_url
  FROM s GROUP BY url HAVING count(j) > 0),
g0 AS ({_usable('generation_docs')}),
g AS (SELECT url AS generation_url, coalesce({_int32('j', '$.id')}, 0) AS generation FROM g0 WHERE j IS NOT NULL),
sd AS (SELECT sl.*, g.generation FROM sl LEFT JOIN g USING (generation_url))"""

SPECIES_DIMENSION_SQL = f"""{SPECIES_SQL}
SELECT url, fetch_id, species_id, fetches, generation_url, generation FROM sd"""

RESOLVE_GENERATION_SQL = f"""{ENTITY_DOCS_SQL.replace('WITH ', 'WITH ', 1)},
links AS (SELECT DISTINCT species_url FROM e WHERE parsed AND species_url <> ''),
{SPECIES_SQL.strip().removeprefix('WITH ')}
SELECT species_url, sd.generation_url, sd.generation, sd.generation IS NOT NULL AS resolved
FROM links LEFT JOIN sd ON sd.url = links.species_url"""

BROKEN_SPECIES_LINKS_SQL = f"""{ENTITY_DOCS_SQL},
pairs AS (SELECT DISTINCT entity_id, coalesce(species_url, '') AS species_url FROM e WHERE id_ok),
{SPECIES_SQL.strip().removeprefix('WITH ')}
SELECT entity_id, species_url,
       CASE WHEN species_url = '' THEN 'link'
            WHEN sd.url IS NULL OR sd.generation_url IS NULL THEN 'species'
            ELSE 'generation' END AS failed_hop
FROM pairs LEFT JOIN sd ON sd.url = pairs.species_url
WHERE species_url = '' OR sd.generation IS NULL"""

FETCH_STATUS_SUMMARY_SQL = """
SELECT CAST(fetched_at AS DATE) AS day, status, count(*) AS fetches,
       count(*) FILTER (WHERE NOT (json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT')) AS unparsable,
       count(*) FILTER (WHERE body = '') AS empty_bodies
FROM creature_docs GROUP BY ALL"""

QUARANTINE_DOCS_SQL = f"""{ENTITY_DOCS_SQL},
{SPECIES_SQL.strip().removeprefix('WITH ')}
SELECT doc_id, v.url, status,
       CASE WHEN NOT status BETWEEN 200 AND 299 THEN 'http_status'
            WHEN NOT parsed THEN 'unparsable'
            WHEN NOT id_ok THEN 'bad_id'
            WHEN NOT valid THEN 'missing_measures'
            WHEN sd.generation IS NULL THEN 'species_unresolved' END AS reason
FROM v LEFT JOIN sd ON sd.url = v.species_url AND v.species_url <> ''
WHERE reason IS NOT NULL"""
