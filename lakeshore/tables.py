"""Names and loading of the lake's input tables.

Every job reads its inputs with `read_table(spark, root, name)`, where `root`
is a folder holding one `<name>.parquet` per table. Readers select only the
columns a job needs, so Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCRAPE_REQUESTS = "scrape_requests"
LISTING_PAGES = "listing_pages"
CREATURE_DOCS = "creature_docs"
SPECIES_DOCS = "species_docs"
GENERATION_DOCS = "generation_docs"
LANDED_ROWS = "landed_rows"
CSV_LINES = "csv_lines"
LAKE_OBJECTS = "lake_objects"

# The six measures, in declared order. The order decides ties when labelling
# a row's weakest (first tied) and strongest (last tied) measure.
MEASURES = [
    "basehp",
    "baseattack",
    "basedefense",
    "basespecialattack",
    "basespecialdefense",
    "basespeed",
]

# The stat names in entity documents that feed the six measures, same order.
STAT_NAMES = ["hp", "attack", "defense", "special-attack", "special-defense", "speed"]

# The flat row landed for each (entity, type entry), in stored column order.
FLAT_COLUMNS = ["entity_id", "name", "weight", "height", "type", *MEASURES, "generation"]

FLAT_SCHEMA = (
    "entity_id int, name string, weight int, height int, type string, "
    "basehp int, baseattack int, basedefense int, basespecialattack int, "
    "basespecialdefense int, basespeed int, generation int"
)

LANDED_SCHEMA = FLAT_SCHEMA + ", source_file string"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table of the lake from `<root>/<name>.parquet`."""
    return spark.read.parquet(table_path(root, name))
