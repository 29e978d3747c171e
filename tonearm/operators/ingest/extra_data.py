"""Flatten the schemaless, nested `additional_info` of submitted listens."""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.json_values import as_object
from tonearm.operators.rows import with_columns_evaluated_once
from tonearm.session import ship_with_tasks
from tonearm.sources.scratch import materialize

_RAW_INFO_SCHEMA = (
    "payload array<struct<track_metadata:struct<additional_info:string>>>"
)


def _deduplicate_keys_keep_last(pairs: list[tuple]) -> dict:
    last_indices = {key: index for index, (key, _) in enumerate(pairs)}
    return dict(pairs[index] for index in sorted(last_indices.values()))


def _leaves(info: str) -> list[tuple[bytes, str]]:
    """Return the dotted path and JSON text of each leaf, keeping the last value when paths collide."""
    leaves = {}
    stack = [
        *reversed(
            json.loads(info, object_pairs_hook=_deduplicate_keys_keep_last).items()
        )
    ]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack.extend(
                (f"{path}.{key}", child) for key, child in reversed(value.items())
            )
        else:
            leaves[path.encode(errors="replace")] = json.dumps(value)
    return list(leaves.items())


def _leaf_maps(infos: pa.Array) -> pa.Array:
    return pa.array(
        [_leaves(info or "{}") for info in infos.to_pylist()],
        pa.map_(pa.string(), pa.string()),
    )


def _flatten_variant(info: Column) -> Column:
    """Flatten a variant object one level at a time, returning the dotted `key` and the `value` of each leaf."""

    def expand_entry(entry: Column) -> Column:
        def prefix_key(child: Column) -> Column:
            return child.withField("key", F.concat_ws(".", entry["key"], child["key"]))

        return F.coalesce(
            F.transform(F.map_entries(as_object(entry["value"])), prefix_key),
            F.array(entry),
        )

    def make_state(entries: Column, is_flat: Column) -> Column:
        return F.struct(
            entries.cast("array<struct<key:string,value:variant>>").alias("entries"),
            is_flat.alias("flat"),
        )

    def flatten_level(acc: Column, _: Column) -> Column:
        was_flat = F.forall(
            acc["entries"], lambda entry: as_object(entry["value"]).isNull()
        )
        next_state = make_state(
            F.flatten(F.transform(acc["entries"], expand_entry)), was_flat
        )
        return F.when(acc["flat"], acc).otherwise(next_state)

    # The number of opening braces is an upper bound on the nesting depth.
    levels = F.array_repeat(F.lit(0), F.regexp_count(F.to_json(info), F.lit("[{]")) - 1)
    return F.aggregate(
        levels, make_state(F.map_entries(as_object(info)), F.lit(False)), flatten_level
    )["entries"]


def flatten_additional_info(validated: DataFrame) -> DataFrame:
    """Return one typed row per leaf of each valid listen's `additional_info`. Objects are flattened; arrays are not.

    When two leaves share a path, the last must be kept, but variants do not preserve key order. The rare listens
    with such a collision are therefore reparsed from the raw body in a Python UDF.
    """
    key = ["payload_id", "position"]
    tracks = validated.filter("payload_ok").selectExpr(
        "payload_id", "posexplode(listens.track) AS (position, track)"
    )
    flattened = with_columns_evaluated_once(
        tracks, leaves=_flatten_variant(F.col("track")["additional_info"])
    )
    json_leaves = F.transform(
        "leaves", lambda leaf: leaf.withField("value", F.to_json(leaf["value"]))
    )
    has_collision = F.expr("size(array_distinct(leaves.key)) < size(leaves)")
    flattened = materialize(
        flattened.select(
            *key, json_leaves.alias("leaves"), has_collision.alias("collides")
        )
    )

    leaves = flattened.filter("NOT collides").select(
        *key, F.inline("leaves").alias("path", "value_json")
    )
    collisions = (
        flattened.filter("collides")
        .groupBy("payload_id")
        .agg(F.collect_list("position").alias("positions"))
    )
    if not collisions.isEmpty():
        bodies = validated.select("payload_id", "body").join(collisions, "payload_id")
        parsed = bodies.withColumn("sent", F.from_json("body", _RAW_INFO_SCHEMA))
        exploded = parsed.withColumn("position", F.explode("positions"))
        info = F.expr("sent.payload[position].track_metadata.additional_info")
        leaves = leaves.union(
            exploded.select(
                *key, F.explode(F.arrow_udf(_leaf_maps, "map<string,string>")(info))
            )
        )
    return leaves.selectExpr(
        "payload_id",
        "position",
        "path",
        """CASE left(value_json, 1)
            WHEN '"' THEN 'string' WHEN '[' THEN 'list' WHEN 'n' THEN 'null'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END AS value_type""",
        "if(value_type = 'string', string(parse_json(value_json)), NULL) AS string_value",
        "if(value_type = 'number', double(value_json), NULL) AS number_value",
        "if(value_type = 'boolean', value_json = 'true', NULL) AS boolean_value",
        "if(value_type = 'list', json_array_length(value_json), NULL) AS list_length",
        "value_json",
    )


ship_with_tasks(__name__)
