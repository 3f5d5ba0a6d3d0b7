"""Exact substring deduplication across documents using run-length indexes.

The corpus is too large to index in one task, and matching every shard against every other shard
would be quadratic. Instead, hashes co-locate candidate passages and an index finds exact matches:

1. Documents are split into passages and sharded. Each shard emits its distinct window anchors.
2. An anchor's *home* is its earliest document. Each shard receives the homes of its shared anchors.
3. Each shard indexes its home passages. All other passages with those anchors are routed to that
   shard and streamed through the index to find long matches.

Two later documents may share a window that is not in the home document. So when an anchor occurs in
three or more documents, its unmatched windows go through another pass with whole windows as
anchors. Hash collisions only cost an extra pass. Texts are shuffled twice: once for sharding and
once for the join with their spans.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    decode,
    encode,
    expr,
    length,
    lit,
    pmod,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tracklake.llm import ragged
from tracklake.llm.columns import unused_column_name
from tracklake.llm.passages import PASSAGE, Passages, WindowRuns
from tracklake.llm.run_index import RunIndex
from tracklake.llm.texts import MEGABYTE, clean_text
from tracklake.operators.joins import lookup
from tracklake.sources.scratch import ScratchSpace, materialize

_WINDOWS_PER_PASSAGE = 32_768
_STREAMED_WINDOWS = 512
_SHARDS_PER_BUCKET = 8
_SHARDS_PER_TASK = 4

# Approximate factor by which a shard's anchor count grows when whole windows are the anchors.
_DENSITY_FACTOR = 16

# When an anchor occurs in this many documents, the later ones may share a window the home lacks.
_HOT_ANCHOR_THRESHOLD = 3

# Matches an incomplete UTF-8 character at the start or end of a byte string.
_PARTIAL_UTF8_PATTERN = r"\A[\x80-\xBF]+|([\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z"

_SHARD_ANCHORS_SCHEMA = (
    "bucket int, shard int, keys array<int>, docs array<bigint>, holders array<tinyint>"
)
_HOME_SHARDS_SCHEMA = "shard int, keys array<long>, docs array<long>, homes array<int>, crowded array<boolean>"
_ROUTED_SCHEMA = f"{PASSAGE}, home int, at_home boolean, crowded boolean"
_MATCHED_SCHEMA = f"{PASSAGE}, end bigint, source_id bigint"


def find_repeats(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = 4 * MEGABYTE
) -> DataFrame:
    """Find substrings of at least ``min_bytes`` that also occur under a lower integer ``doc_id``.

    Texts are compared as UTF-8 without normalisation, and matches never cross document boundaries.
    Adds these columns, replacing any with the same name:

    - ``spans``: the maximal duplicate spans, as half-open byte ranges;
    - ``n_removed``: the number of bytes in those spans; ``kept_bytes``: all other bytes, in order;
    - ``source_id``: the lowest id containing any of the duplicate substrings, or null.

    Null text is treated as empty, and long texts are not truncated. All input rows are returned.
    Rows with the same id never match each other, whether or not they are identical. Rows with a
    null id are excluded from matching. ``shard_bytes`` limits the work per task and does not affect
    the result.
    """
    docs_with_spans = _with_spans(docs, min_bytes, shard_bytes)
    kept_bytes = array_join(_parts_outside_spans(), "").cast("binary")
    n_removed = aggregate(
        "spans", expr("0L"), lambda acc, span: acc + span.end - span.start
    )
    return docs_with_spans.withColumns(
        {"n_removed": n_removed, "kept_bytes": kept_bytes}
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = 4 * MEGABYTE
) -> DataFrame:
    """Remove the ``find_repeats`` spans from ``text``, including partially covered characters.

    Nulls and duplicate ids are handled as in ``find_repeats``. Texts without spans are unchanged.
    The result has exactly the columns of ``docs``, regardless of their names.
    """
    row = struct("*").withField("text", lit(""))
    spans_df = _with_spans(
        docs.select(row.alias("row"), "doc_id", "text"), min_bytes, shard_bytes
    )
    parts = transform(_parts_outside_spans(), _trim_partial_characters)
    text = when(size("spans") > 0, array_join(parts, "")).otherwise(col("text"))
    return spans_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


@dataclass(frozen=True)
class _MatchPass:
    """Executor-side steps of a pass. Anchors are packed in arrays, one row per shard and bucket."""

    width: int
    whole_windows: bool
    buckets: int

    def name_anchors(self, shard: pa.Table) -> pa.Table:
        """Return the shard's distinct anchors with their earliest document and document count."""
        _, _, keys, docs = self._anchored(shard)
        order = np.lexsort((docs, keys))
        is_new_key = ragged.run_starts(keys[order])
        counts = ragged.segment_sums(
            is_new_key | ragged.run_starts(docs[order]), ragged.run_offsets(is_new_key)
        )
        doc_counts = np.zeros(len(keys), np.int8)
        doc_counts[order[is_new_key]] = np.minimum(counts, _HOT_ANCHOR_THRESHOLD)
        keys, docs, doc_counts = (
            values[doc_counts > 0] for values in (keys, docs, doc_counts)
        )
        anchors = _group_by_destination(
            "bucket",
            keys >> 32,
            keys=keys.astype(np.int32),
            docs=docs,
            holders=doc_counts,
        )
        return anchors.append_column(
            "shard", pa.repeat(shard["shard"][0], len(anchors))
        )

    def find_homes(self, bucket: pa.Table) -> pa.Table:
        """Return, per shard, the earliest document and home shard of each of its shared anchors."""
        keys, offsets = ragged.from_lists(bucket["keys"])
        keys = bucket["bucket"][0].as_py() << 32 | keys.view(np.uint32).astype(np.int64)
        docs, doc_counts = (
            ragged.from_lists(bucket[name])[0] for name in ("docs", "holders")
        )
        order = np.argsort(keys)
        shards = np.repeat(bucket["shard"].to_numpy(), np.diff(offsets))
        group_offsets = ragged.run_offsets(ragged.run_starts(keys[order]))
        totals = ragged.segment_sums(doc_counts[order].astype(np.int64), group_offsets)
        shared_groups = np.flatnonzero(totals > 1)
        members, member_offsets = ragged.gather_indices(group_offsets, shared_groups)
        group_ids = shared_groups[ragged.owners(member_offsets)]
        # Break ties by shard to stay deterministic when a retried task gets a different row order.
        members = order[members]
        members = members[np.lexsort((shards[members], docs[members], group_ids))]
        home_indices = np.repeat(members[member_offsets[:-1]], np.diff(member_offsets))
        return _group_by_destination(
            "shard",
            shards[members],
            keys=keys[members],
            docs=docs[home_indices],
            homes=shards[home_indices],
            crowded=totals[group_ids] >= _HOT_ANCHOR_THRESHOLD,
        )

    def route(self, shard: pa.Table, home_lists: pa.Table) -> pa.Table:
        """Return the shard's passages that have shared anchors, tagged with the ``home`` shard."""
        passages, runs, keys, docs = self._anchored(shard)
        home_lists = home_lists.drop_columns("shard")
        anchors = pa.table(
            list(map(pc.list_flatten, home_lists.columns)), home_lists.column_names
        )
        indices = pc.index_in(keys, anchors["keys"].combine_chunks())
        is_shared = np.asarray(indices.is_valid())
        anchors = anchors.take(indices.drop_null())
        homes = anchors["homes"].to_numpy()
        is_home = (homes == shard["shard"][0].as_py()) & (
            anchors["docs"].to_numpy() == docs[is_shared]
        )
        runs, offsets = runs.only(is_shared).joined(np.where(is_home, -1, homes))
        return (
            passages.cut(runs)
            .append_column("home", [homes[offsets[:-1]]])
            .append_column("at_home", [is_home[offsets[:-1]]])
            .append_column(
                "crowded",
                [ragged.segment_sums(anchors["crowded"].to_numpy(), offsets) > 0],
            )
        )

    def match(self, routed: pa.Table) -> pa.Table:
        """Return long matches (``end`` set) and passages that need another pass (``end`` null)."""
        routed, is_home = (
            routed.drop_columns(["home", "part", "at_home"]),
            routed["at_home"],
        )
        indexed = Passages(routed.filter(is_home), self.width)
        probes = Passages(routed.filter(pc.invert(is_home)), self.width)
        streamed = Passages(
            probes.cut(probes.windows().split(_STREAMED_WINDOWS)), self.width
        )

        index = RunIndex(indexed.data, indexed.offsets)
        lengths, positions = index.matching_statistics(
            streamed.data, streamed.offsets, self.width
        )
        is_match = lengths == self.width
        continues_run = (
            np.append(False, is_match[:-1] & (np.diff(positions) == 1)) & is_match
        )
        run_starts = np.flatnonzero(is_match & ~continues_run)
        run_ends = np.flatnonzero(is_match & ~np.roll(continues_run, -1))
        source_ids = indexed.rows["doc_id"].to_numpy()[
            index.texts_at(positions[run_starts])
        ]
        # Exclude self-matches: a long document is spread over many shards and may match itself.
        is_later = source_ids < streamed.values("doc_id", run_starts)
        matches = WindowRuns(run_starts, run_ends - run_starts + 1).only(is_later)
        spans = streamed.place(matches)
        ends = spans["start"].to_numpy() + matches.counts + self.width - 1
        spans = spans.append_column("end", [ends]).append_column(
            "source_id", [source_ids[is_later]]
        )

        hot_windows = streamed.windows().only(streamed.rows["crowded"].to_numpy())
        is_hot = np.zeros(len(is_match), bool)
        is_hot[ragged.ranges(*hot_windows)] = True
        unmatched = streamed.cut(WindowRuns.marked(is_hot & ~is_match))
        combined = pa.concat_tables([spans, unmatched], promote_options="default")
        return combined.drop_columns("crowded")

    def _anchored(
        self, shard: pa.Table
    ) -> tuple[Passages, WindowRuns, np.ndarray, np.ndarray]:
        """Return passages, window runs, anchor keys (bucket plus 32 hash bits) and document ids."""
        passages = Passages(shard.drop_columns("shard"), self.width)
        runs, hashes = passages.anchors(self.whole_windows)
        keys = (hashes % (self.buckets << 32)).view(np.int64)
        return passages, runs, keys, passages.values("doc_id", runs.firsts)


def _with_spans(docs: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    if width < 2:
        raise ValueError("a repeated string must have at least two bytes")
    join_key = unused_column_name(docs, "document")
    match_col = unused_column_name(docs, "found")
    with ScratchSpace(docs.sparkSession) as scratch:
        spans = materialize(
            _merged(
                _find_long_matches(
                    _split_into_passages(docs, width), width, shard_bytes, scratch
                )
            )
        )
    spans = spans.select(struct("doc_id", "version"), struct("spans", "source_id"))
    return (
        docs.withColumn(
            join_key, struct(*_doc_key_columns()).cast(spans.schema[0].dataType)
        )
        .join(spans.toDF(join_key, match_col), join_key, "left")
        .withColumn("spans", coalesce(col(match_col).spans, array()))
        .withColumn("source_id", col(match_col).source_id)
        .drop(join_key, match_col)
    )


def _doc_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("version"),
    ]


def _split_into_passages(docs: DataFrame, width: int) -> DataFrame:
    """Split documents into bounded-size passages that overlap so that no window is lost."""
    starts = f"sequence(0L, length(data) - {width}, {_WINDOWS_PER_PASSAGE})"
    passage = f"struct(start, substr(data, int(start) + 1, {_WINDOWS_PER_PASSAGE + width - 1}))"
    return (
        docs.select(*_doc_key_columns(), clean_text().cast("binary").alias("data"))
        .filter(f"doc_id IS NOT NULL AND length(data) >= {width}")
        .selectExpr(
            "doc_id",
            "version",
            f"inline(transform({starts}, start -> {passage})) AS (start, data)",
        )
    )


def _find_long_matches(
    passages: DataFrame, width: int, shard_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Run passes until no passages remain. Each pass resolves at least every anchor's home."""
    matches = passages.sparkSession.createDataFrame([], _MATCHED_SCHEMA).limit(0)
    whole_windows = False
    while num_windows := passages.selectExpr(
        f"sum(length(data) - {width - 1})"
    ).first()[0]:
        num_shards = math.ceil(
            num_windows * (_DENSITY_FACTOR if whole_windows else 1) / shard_bytes
        )
        num_shards = max(
            num_shards, passages.sparkSession.sparkContext.defaultParallelism
        )
        steps = _MatchPass(
            width, whole_windows, math.ceil(num_shards / _SHARDS_PER_BUCKET)
        )
        routed = scratch.save(_route_passages(passages, steps, num_shards))
        results = scratch.save(
            _match_passages(routed, steps, num_shards, shard_bytes, scratch)
        )
        matches = matches.union(results.filter("end IS NOT NULL"))
        passages = results.filter("end IS NULL").select(*passages.columns)
        whole_windows = True
    return matches


def _route_passages(
    passages: DataFrame, steps: _MatchPass, num_shards: int
) -> DataFrame:
    """Assign passages to home shards. The shards are read twice but reuse a single shuffle."""
    shard = pmod(xxhash64("doc_id", "version", "start"), lit(num_shards)).cast("int")
    sharded = _repartition_and_group(
        passages.withColumn("shard", shard), num_shards, "shard"
    )
    anchors = sharded.applyInArrow(
        lambda table: steps.name_anchors(table), _SHARD_ANCHORS_SCHEMA
    )
    buckets = _repartition_and_group(anchors, num_shards, "bucket")
    homes = buckets.applyInArrow(
        lambda table: steps.find_homes(table), _HOME_SHARDS_SCHEMA
    )
    cogrouped = sharded.cogroup(_repartition_and_group(homes, num_shards, "shard"))
    return cogrouped.applyInArrow(
        lambda left, right: steps.route(left, right), _ROUTED_SCHEMA
    )


def _match_passages(
    routed: DataFrame,
    steps: _MatchPass,
    num_shards: int,
    shard_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Match passages, salting skewed shards so that several tasks each index and probe them."""
    salt_counts = scratch.save(
        routed.filter("NOT at_home")
        .groupBy("home")
        .agg(expr(f"int(ceil(sum(length(data)) / {shard_bytes})) AS parts"))
    )
    joined = lookup(routed, salt_counts, "home")
    salt_expr = "int(pmod(xxhash64(start, version, doc_id), parts)) AS part"
    salted = joined.filter("NOT at_home OR parts = 1").selectExpr(
        *routed.columns, salt_expr
    )
    # Replicate in two stages with a shuffle in between, so no single task writes every copy.
    replicated = (
        joined.filter("at_home AND parts > 1")
        .selectExpr("*", "int(sqrt(parts)) AS stride")
        .selectExpr("*", "explode(sequence(0, stride - 1)) AS first")
        .repartition(_num_partitions(routed, num_shards), "doc_id", "start", "first")
        .selectExpr(
            *routed.columns, "explode(sequence(first, parts - 1, stride)) AS part"
        )
    )
    grouped = _repartition_and_group(
        salted.union(replicated), num_shards, "home", "part"
    )
    return grouped.applyInArrow(lambda table: steps.match(table), _MATCHED_SCHEMA)


def _repartition_and_group(df: DataFrame, num_shards: int, *keys: str) -> GroupedData:
    return df.repartition(_num_partitions(df, num_shards), *keys).groupBy(*keys)


def _num_partitions(df: DataFrame, num_shards: int) -> int:
    """Choose a partition count. Spark sizes tasks by bytes, a poor proxy for the work done here."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(num_shards / _SHARDS_PER_TASK), parallelism)


def _merged(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into spans.

    Starts and ends are sorted separately. A span begins wherever a start exceeds the previous end.
    """
    span_starts = "filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1))"
    span_ends = (
        "filter(ends, (stop, i) -> i = size(ends) - 1 OR get(starts, i + 1) > stop)"
    )
    return (
        matches.groupBy("doc_id", "version")
        .agg(
            expr("collect_set(struct(start, end)) marks"),
            expr("min(source_id) source_id"),
        )
        .withColumns(
            {"starts": sort_array("marks.start"), "ends": sort_array("marks.end")}
        )
        .withColumns({"start": expr(span_starts), "end": expr(span_ends)})
        .select(
            "doc_id", "version", arrays_zip("start", "end").alias("spans"), "source_id"
        )
    )


def _parts_outside_spans() -> Column:
    """Return the parts of the text outside ``spans``. A part may start or end mid-character."""

    def extract_parts(data: Column) -> Column:
        return zip_with(
            array_prepend("spans.end", expr("0L")),
            array_append("spans.start", length(data).cast("bigint")),
            lambda start, end: substr(data, start + 1, end - start).cast("string"),
        )

    # Bind the text to a lambda argument so that it is encoded once rather than once per span.
    return transform(array(clean_text().cast("binary")), extract_parts)[0]


def _trim_partial_characters(part: Column) -> Column:
    """Trim partial UTF-8 characters at both ends, using Latin-1 so the regex matches raw bytes."""
    latin1_text = decode(part.cast("binary"), "ISO-8859-1")
    trimmed = regexp_replace(latin1_text, _PARTIAL_UTF8_PATTERN, "")
    return encode(trimmed, "ISO-8859-1").cast("string")


def _group_by_destination(
    key_col: str, destinations: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Return one row per distinct destination, with its ``columns`` values collected into lists."""
    order = np.argsort(destinations, kind="stable")
    offsets = ragged.run_offsets(ragged.run_starts(destinations[order]))
    lists = {
        name: ragged.to_lists(values[order], offsets)
        for name, values in columns.items()
    }
    return pa.table(
        {key_col: destinations[order[offsets[:-1]]].astype(np.int32), **lists}
    )
