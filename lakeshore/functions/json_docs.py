"""Decoding of fetched JSON bodies into typed columns.

Bodies are decoded with `from_json` against a narrow schema whose leaves are
VARIANT. Only the declared top-level fields are materialised, so large unused
parts of a document (moves, sprites, flavour texts) are skipped by the parser.
VARIANT leaves keep the JSON type of each value, which lets the decoders tell
an integer `7` from a string `"7"`, and means a wrongly typed field never marks
the whole document as unusable.

A body "parses" when it is one JSON object and nothing else. Spark's parser stops
at the end of a value, so the body is parsed as the first element of an array
that ends in a mark: text after the object, a second object or an early bracket
keep the mark from being the second and last element. A fetch is "usable" when
its HTTP status is 2xx and its body parses. Field names match case-sensitively,
so `Weight` is not `weight`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The field that marks the end of the array in which a body is parsed.
END = "_end"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

ENTITY_FIELDS = ["id", "name", "weight", "height", "types", "stats", "species"]
LISTING_FIELDS = ["count", "next", "previous", "results"]
SPECIES_FIELDS = ["id", "name", "generation"]
GENERATION_FIELDS = ["id", "name"]

TYPES_SCHEMA = "array<struct<type: struct<name: string>>>"
STATS_SCHEMA = "array<struct<base_stat: int, stat: struct<name: string>>>"
RESULTS_SCHEMA = "array<struct<url: string>>"


def decode_object(body: Column | str, fields: Iterable[str]) -> Column:
    """Decode a body that is one JSON object, keeping each named field as a VARIANT; else null."""
    element = ", ".join([*(f"`{f}`: variant" for f in fields), f"{END}: boolean"])
    body = F.col(body) if isinstance(body, str) else body
    both = F.from_json(F.concat(F.lit("["), body, F.lit(f',{{"{END}":true}}]')), f"array<struct<{element}>>", STRICT)
    # The one-row array binds the parsed body to a name, so that it is parsed once.
    whole = F.filter(F.array(both), lambda b: (F.size(b) == 2) & F.get(b, F.lit(1))[END])
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def parses(decoded: Column) -> Column:
    """True when the decoded body was a JSON object."""
    return decoded.isNotNull()


def ok_status(status: Column | str) -> Column:
    status = F.col(status) if isinstance(status, str) else status
    return status.between(200, 299)


def usable(status: Column | str, decoded: Column) -> Column:
    """A 2xx fetch whose body is a JSON object; never null."""
    return F.coalesce(ok_status(status) & parses(decoded), F.lit(False))


def json_type(value: Column) -> Column:
    """The JSON type of a VARIANT value as Spark names it (BIGINT, STRING, ...)."""
    return F.schema_of_variant(value)


def json_int(value: Column) -> Column:
    """The value as INT when it is a JSON integer that fits 32 bits, else null."""
    return F.when(json_type(value) == "BIGINT", F.try_variant_get(value, "$", "int"))


def json_long(value: Column) -> Column:
    """The value as BIGINT when it is a JSON integer that fits 64 bits, else null."""
    return F.when(json_type(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))


def json_string(value: Column) -> Column:
    """The unescaped text of a JSON string value, else null."""
    return F.when(json_type(value) == "STRING", F.variant_get(value, "$", "string"))


def json_field_string(value: Column, path: str) -> Column:
    """The text of a JSON string at `path` inside a VARIANT value, else null."""
    return json_string(F.try_variant_get(value, path, "variant"))


def json_array(value: Column, element_schema: str) -> Column:
    """A JSON array cast to a typed array in one step; null when the value is not an array.

    The cast is lenient per element: an element that does not match the
    element type becomes null and its neighbours are kept, and a missing
    field of an element is null.
    """
    return F.try_variant_get(value, "$", element_schema)


def entity_fields(decoded: Column) -> dict[str, Column]:
    """Typed fields of a decoded entity document, null where not present.

    `types` is the list of type names in entry order (null for an entry
    without a name); `stats` is a list of (name, base_stat) pairs.
    """
    types = json_array(decoded["types"], TYPES_SCHEMA)
    stats = json_array(decoded["stats"], STATS_SCHEMA)
    return {
        "id_ok": json_int(decoded["id"]).isNotNull(),
        "entity_id": json_int(decoded["id"]),
        "name": json_string(decoded["name"]),
        "weight": json_int(decoded["weight"]),
        "height": json_int(decoded["height"]),
        "species_url": json_field_string(decoded["species"], "$.url"),
        "types": F.transform(types, lambda t: t["type"]["name"]),
        "stats": F.transform(stats, lambda s: F.struct(s["stat"]["name"].alias("name"), s["base_stat"].alias("base_stat"))),
    }


def listing_links(decoded: Column) -> Column:
    """The `results` of a decoded listing as an array of link URLs (null if absent)."""
    return F.transform(json_array(decoded["results"], RESULTS_SCHEMA), lambda r: r["url"])


def offset_of_link(url: Column) -> Column:
    """The `offset` query parameter of a listing link as BIGINT, else null."""
    return F.regexp_extract(url, r"[?&]offset=(-?[0-9]+)(?:&|$)", 1).try_cast("bigint")


def evaluate_once(df: DataFrame, keep: Iterable[str], columns: dict[str, Column]) -> DataFrame:
    """Select `keep` plus `columns`, computed once per row behind a filter fence.

    Decoded fields are costly (a JSON parse and VARIANT casts). Were they
    plain projections, Catalyst would push a later filter on them below the
    projection by inlining their expressions, so the body would be parsed
    again for every reference in the filter. Emitting them from a one-row
    `inline` generator keeps later filters above it: each body is parsed
    exactly once, inside the scan's stage.
    """
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select(*keep, F.inline(F.array(row)))
