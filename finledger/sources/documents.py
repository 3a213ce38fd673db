"""Landed JSON documents as a DataFrame, one row per received file.

Documents are ``doc_id bigint, source_file string, received_at timestamp,
body string``: a landing table such as ``pl_reports`` already has this shape,
and :func:`read_document_files` builds it from raw JSON files. Each body is
parsed once into a variant, and its trees are walked inside the document's row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "source_file", "received_at", "body")


def read_document_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Whole JSON files as documents; the id is a hash of the path, received_at the file time.

    One task reads one file, so parallelism comes from having many files.
    """
    raw = spark.read.option("wholetext", True).text(paths)
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("doc_id"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("body"),
    )


def parsed(docs: DataFrame) -> DataFrame:
    """Documents with their body parsed as a variant in ``doc`` (NULL when it is not JSON).

    Documents that already carry ``doc`` (for instance staged ones) are not parsed again.
    """
    if "doc" in docs.columns:
        return docs
    return docs.withColumn("doc", F.try_parse_json(F.col("body")))


def node(v: Column, path: str) -> Column:
    """The variant at a JSON path, NULL when absent."""
    return F.try_variant_get(v, path, "variant")


def text(v: Column, path: str) -> Column:
    """The string at a JSON path; NULL when absent or not a string."""
    at = node(v, path)
    return F.when(F.schema_of_variant(at) == "STRING", F.try_variant_get(at, "$", "string"))


def names(v: Column, path: str) -> Column:
    """The names in the JSON object at a path, as the keys of a map; NULL when there is no object.

    A :func:`node` is a copy of all that lies below it; this looks at the names alone.
    """
    return F.try_variant_get(v, path, "map<string,boolean>")


def has(v: Column, path: str, name: str) -> Column:
    """Whether there is an object at a JSON path that has a value, null included, under ``name``."""
    return F.coalesce(F.map_contains_key(names(v, path), name), F.lit(False))


def structs(v: Column, path: str, fields: str) -> Column:
    """The JSON objects at a path, read once into structs of ``fields``.

    A lone object gives a one-element array, and what is no object a NULL element. NULL
    when there is neither an array nor an object.
    """
    one = F.try_variant_get(v, path, f"struct<{fields}>")
    return F.coalesce(F.try_variant_get(v, path, f"array<struct<{fields}>>"), F.when(one.isNotNull(), F.array(one)))


def as_list(v: Column) -> Column:
    """A JSON array as ``array<variant>``; a lone value as a one-element array; NULL stays NULL."""
    return F.when(v.isNotNull(), F.coalesce(F.try_variant_get(v, "$", "array<variant>"), F.array(v)))


def nesting(body: Column) -> Column:
    """How many levels deep the objects of a JSON text are nested."""
    bare = F.regexp_replace(F.regexp_replace(body, r"(?s)\\.", ""), '"[^"]*"', "")  # no escapes, then no strings

    def count(seen: Column, brace: Column) -> Column:
        now = seen["now"] + F.when(brace == "{", 1).when(brace == "}", -1).otherwise(0)
        return F.struct(now.alias("now"), F.greatest(seen["most"], now).alias("most"))

    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))
    return F.aggregate(F.split(F.regexp_replace(bare, "[^{}]+", ""), ""), start, count)["most"]


#: Trees of so many levels are walked without measuring how deep their document is nested.
SHALLOW = 8


def walk(roots: Column, children_of: Callable[[Column], Column], body: Column) -> Column:
    """All nodes of a tree in one array, level by level.

    ``roots`` is an array of nodes (structs of one type), ``children_of`` gives a node's
    own such array or NULL, and ``body`` is the JSON text around the tree. The walk is a
    fold inside the row, so that no document is taken apart over several tasks. Each step
    copies what has been found so far, so there are as many as levels, not as nodes.
    """

    def deeper(tree: Column, _: Column) -> Column:
        below = F.flatten(F.filter(F.transform(tree["level"], children_of), lambda c: c.isNotNull()))
        both = F.struct(below.alias("level"), F.concat(tree["found"], tree["level"]).alias("found"))
        return F.when(F.size(tree["level"]) == 0, tree).otherwise(both)

    def down(tree: Column, levels: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(0), levels), tree, deeper)

    # Arrays of one element, so that the roots and the first levels are computed once.
    start = F.transform(F.array(roots), lambda top: F.struct(top.alias("level"), F.slice(top, 1, 0).alias("found")))
    first = F.transform(start, lambda tree: down(tree, F.lit(SHALLOW)))
    return F.transform(first, lambda t: F.when(F.size(t["level"]) == 0, t["found"]).otherwise(down(t, nesting(body))["found"]))[0]


def in_reading_order(nodes: Column) -> Column:
    """The nodes of a tree by their ``path``, each before those below it."""

    def ordered(found: Column) -> Column:
        places = F.sort_array(F.transform(found, lambda node, i: F.struct(node["path"].alias("path"), i.alias("i"))))
        return F.transform(places, lambda place: F.get(found, place["i"]))

    return F.transform(F.array(nodes), ordered)[0]  # an array of one element, so that the nodes are computed once
