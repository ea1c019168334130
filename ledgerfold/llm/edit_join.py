"""Edit-distance similarity self-join that finds near duplicates of earlier lines.

If a line is split into k + 1 disjoint segments, k edits leave at least one unchanged and close to
its original offset; see Li, Deng, Wang and Feng, "Pass-Join" (2011). More strongly, s - k of s
segments are unchanged and followed by a segment with at most one edit, so half of that segment is
unchanged too. Each segment is therefore indexed together with either half of the next, under every
length band and offset zone in which it can match. Lines of equal or shorter length probe the index
with their substrings. Bloom filters on both sides drop keys that occur only once before the join.
Pairs with enough segment hits and shared trigrams are verified by banded bit-parallel edit distance.

Lines that share a hot key, such as those generated from one template, form a hot bucket (the
``crowd`` column) and skip the all-pairs join. They are first compared with the earliest line in the
bucket, which resolves close variants of a single line. If only a few remain unresolved, they are
compared directly with the earlier lines in their bucket. Otherwise each unresolved line is
segmented again, using the segments that are rarest in its bucket, and a tiled join handles any
remaining skew. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.llm.edit_distance import bounded_edit_distance
from ledgerfold.llm.shuffles import (
    TILE_ROWS,
    Materializer,
    materialize,
    stored_briefly,
    tiled_join,
)
from ledgerfold.operators.bloom import bloom_semi_join
from ledgerfold.operators.skew import salted_join
from ledgerfold.runtime import session_settings, get_shuffle_partitions

#: A key is hot when more than this many segments share it.
SEGMENT_SKEW_THRESHOLD = 32

#: Length bands are processed in about this many passes to keep Bloom filters and shuffles small.
#: Fewer passes are used if each would cover fewer than ``TURN_CHARACTERS`` characters.
NUM_PASSES = 24
TURN_CHARACTERS = 20_000_000

#: Hot buckets are also processed in passes, as each character expands into several wide rows.
HOT_BUCKET_CHARS_PER_PASS = 500_000

_MAX_SEGMENT_WIDTH = 32
_SKETCH_WORDS = 16
_HOT_BUCKET_KEY = ["low", "zone_width", "crowd"]
_HIT_KEY = [*_HOT_BUCKET_KEY, "id", "other", "needed"]

#: Spark estimates exploded substrings at the size of their source lines and would broadcast them.
_NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@dataclass(frozen=True)
class EditTolerance:
    """Allow one edit per ``chars_per_edit`` characters of the shorter line, up to ``max_edits``."""

    max_edits: int | None = None
    chars_per_edit: int = 10

    def __post_init__(self) -> None:
        if self.chars_per_edit < 2 or self.edits(self.chars_per_edit) < 0:
            raise ValueError(f"unusable tolerance: {self}")

    def edits(self, length: int) -> int:
        edits = length // self.chars_per_edit
        return edits if self.max_edits is None else min(edits, self.max_edits)

    def sql(self, *lengths: str) -> str:
        """Return SQL for the number of edits allowed between lines of the given lengths."""
        bounds = [f"{length} div {self.chars_per_edit}" for length in lengths]
        cap = "NULL" if self.max_edits is None else self.max_edits
        return f"int(least({', '.join(bounds)}, {cap}))"


class _LengthBand(NamedTuple):
    """Segment and zone widths for probe lines of ``low`` to ``high`` characters."""

    low: int
    high: int
    longest_partner: int
    width: int
    zone_width: int


def near_repeats(
    lines: DataFrame,
    tolerance: EditTolerance,
    crowded_segment: int = SEGMENT_SKEW_THRESHOLD,
) -> DataFrame:
    """Return the ``place`` of every ``line`` that matches a line with a smaller ``place``.

    Both ``line`` and ``place`` must be unique; ``place`` may be of any orderable type.
    """
    lines = (
        lines.select("place", "line", F.length("line").alias("length"))
        .filter(f"{tolerance.sql('length')} > 0")
        .sortWithinPartitions("length")
        .withColumn("id", F.monotonically_increasing_id())
    )
    with stored_briefly(lines.sparkSession) as materialize_temp:
        lines = materialize_temp(lines, "lines")
        candidates = [
            _find_candidates(
                lines, bands, num_shards, tolerance, crowded_segment, materialize_temp
            )
            for bands, num_shards in _plan_passes(lines, tolerance)
        ]
        if candidates:
            candidates = materialize_temp(reduce(DataFrame.union, candidates), "leads")
            matched_ids = _resolve_candidates(
                candidates, lines, tolerance, crowded_segment
            )
            lines = lines.join(matched_ids, "id", "left_semi")
        return materialize(lines.select("place"), "near-repeats")


def _build_length_bands(
    max_length: int, tolerance: EditTolerance
) -> Iterator[_LengthBand]:
    """Yield length bands that cover lines of up to ``max_length`` characters.

    Indexed lines get one more segment than allowed edits, or two if that barely reduces the width.
    """
    low = tolerance.chars_per_edit
    while low <= max_length:
        high = low + low // 8
        indexed_lengths = range(low, high + tolerance.edits(high) + 1)
        extra_segments = 2 if low >= 7 * tolerance.chars_per_edit else 1
        width = min(
            n // (tolerance.edits(min(n, high)) + extra_segments)
            for n in indexed_lengths
        )
        yield _LengthBand(
            low,
            high,
            indexed_lengths[-1],
            min(width, _MAX_SEGMENT_WIDTH),
            4 * tolerance.edits(high),
        )
        low = high + 1


def _plan_passes(
    lines: DataFrame, tolerance: EditTolerance
) -> Iterator[tuple[list[_LengthBand], int]]:
    """Yield similarly sized batches of non-empty bands, each with its shard count.

    A band too large for one pass is split over several, each handling one shard of its segments.
    """
    bands = list(
        _build_length_bands(lines.agg(F.max("length")).first()[0] or 0, tolerance)
    )
    if not bands:
        return
    sizes = dict(
        _assign_bands(lines, bands, "high").groupBy("low").sum("length").collect()
    )
    max_chars = max(sum(sizes.values()) / NUM_PASSES, TURN_CHARACTERS)
    batches = [[]]
    for band in (band for band in bands if band.low in sizes):
        if batches[-1] and sum(sizes[b.low] for b in [*batches[-1], band]) > max_chars:
            batches.append([])
        batches[-1].append(band)
    yield from (
        (batch, ceil(sum(sizes[band.low] for band in batch) / max_chars))
        for batch in batches
    )


def _assign_bands(
    df: DataFrame, bands: Sequence[_LengthBand], upper_field: str
) -> DataFrame:
    """Emit each row once per band whose range from ``low`` to ``upper_field`` covers its length."""
    fields = ", ".join(f"{name}: int" for name in _LengthBand._fields)
    bands_sql = f"array({', '.join(f'struct{tuple(band)}' for band in bands)})"
    min_length = min(b.low for b in bands)
    max_length = max(getattr(b, upper_field) for b in bands)
    return (
        df.filter(f"length BETWEEN {min_length} AND {max_length}")
        .selectExpr("*", f"inline(CAST({bands_sql} AS array<struct<{fields}>>))")
        .filter(f"length BETWEEN low AND {upper_field}")
    )


def _merge_bands_by_width(bands: Sequence[_LengthBand]) -> list[_LengthBand]:
    """Merge bands with the same segment width, since they split a line into the same segments."""
    low_by_width = {band.width: band.low for band in reversed(bands)}
    return list(
        {
            band.width: band._replace(low=low_by_width[band.width]) for band in bands
        }.values()
    )


def _code_points() -> Column:
    """Encode ``line`` as UTF-32 for constant-time indexing, with padding after the last segment."""
    return F.encode(F.concat("line", F.lit("\n" * (_MAX_SEGMENT_WIDTH + 1))), "UTF-32")


def _substring_sql(start: str, length: str) -> str:
    return f"substr(points, 4 * ({start}) + 1, 4 * ({length}))"


def _generate_segment_keys(
    lines: DataFrame, step: str, shifts: Sequence[int], share: str
) -> DataFrame:
    """Generate join keys for the segments that start every ``step`` characters.

    Each segment is hashed with the first half of the next segment, and with its second half offset
    by each of ``shifts``. Only ``segment`` hashes that satisfy the SQL predicate ``share`` are used.
    """
    half = "shiftright(width, 1)"
    suffixes = [_substring_sql("start + width", half)]
    suffixes += [
        f"1, {_substring_sql(f'start + width + {half} + {n}', f'width - {half}')}"
        for n in shifts
    ]
    keys = ", ".join(f"xxhash64(segment, {suffix})" for suffix in suffixes)
    return (
        lines.withColumn("points", _code_points())
        .selectExpr("*", f"explode(sequence(0, length - width, {step})) AS start")
        .selectExpr("*", f"xxhash64({_substring_sql('start', 'width')}) AS segment")
        .filter(share)
        .selectExpr("*", f"posexplode(array({keys})) AS (variant, key)")
        .selectExpr("key", "id", "length", "width AS cut", "start", "variant")
    )


def _find_recurring_keys(
    lines: DataFrame,
    bands: Sequence[_LengthBand],
    share: str,
    crowded_segment: int,
    hold: Materializer,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the segments, the subset frequent enough to be hot in some zone, and the probes.

    Bloom filters drop nearly all rows that could only match themselves.
    """
    merged_bands = _merge_bands_by_width(bands)
    segments = _generate_segment_keys(
        _assign_bands(lines, merged_bands, "longest_partner"), "width", [0], share
    )
    key_counts = hold(segments.groupBy("key").count(), "segment-keys")
    is_repeated = F.col("count") > 1
    is_frequent = F.col("count") > crowded_segment
    count_exprs = F.count("*"), F.count_if(is_repeated), F.count_if(is_frequent)
    n_keys, n_repeated, n_frequent = key_counts.agg(*count_exprs).first()
    # The excluded probes are the line's own segments, whose key counts already show any match.
    probes = _generate_segment_keys(
        _assign_bands(lines, merged_bands, "high"), "1", [0, -1, 1], share
    ).filter("variant > 1 OR start % cut > 0")
    probes = hold(bloom_semi_join(probes, key_counts, ["key"], n_keys), "probes")
    join_keys = key_counts.filter(is_repeated).select("key").union(probes.select("key"))
    max_join_keys = min(n_repeated + probes.count(), n_keys)
    segments = hold(
        bloom_semi_join(segments, join_keys, ["key"], max_join_keys), "segments"
    )
    frequent = bloom_semi_join(
        segments, key_counts.filter(is_frequent), ["key"], n_frequent
    )
    return segments, frequent, probes.union(segments)


def _index(
    segments: DataFrame, bands: Sequence[_LengthBand], tolerance: EditTolerance
) -> DataFrame:
    max_edits = tolerance.sql("length", "high")
    min_start = f"start - least(number, {max_edits})"
    max_start = f"start + least(number, {max_edits} div 2, segments - 1 - number)"
    zones = f"sequence(({min_start}) div zone_width, ({max_start}) div zone_width)"
    return (
        _assign_bands(segments, bands, "longest_partner")
        .filter("cut = width")
        .selectExpr(
            "*", "int(length div width) AS segments", "int(start div width) AS number"
        )
        .selectExpr("*", f"explode({zones}) AS zone")
        .withColumn("key", F.xxhash64("key", "low", "zone"))
    )


def _assign_probes_to_bands(
    probes: DataFrame, bands: Sequence[_LengthBand]
) -> DataFrame:
    key = "xxhash64(key, low, start div zone_width) AS key"
    return (
        _assign_bands(probes, bands, "high")
        .filter("cut = width")
        .selectExpr(
            key, "id AS other", "length AS other_length", "start AS other_start"
        )
    )


def _find_hot_keys(index: DataFrame, crowded_segment: int) -> DataFrame:
    return (
        index.groupBy("key", "low", "zone_width")
        .agg(F.min("id").alias("crowd"), F.count("*").alias("holders"))
        .filter(F.col("holders") > crowded_segment)
        .drop("holders")
    )


def _count_segment_hits(
    index: DataFrame, probes: DataFrame, hot_keys: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """Count the segments of line ``id`` found in line ``other`` as ``hits``, per band ``low``.

    Each hot key maps to a bucket (``crowd``) identified by one of its line ids. The bucket replaces
    the indexed line when matched with probes, and the probe line when matched with segments.
    """
    entries = (
        index.select("key", "low", "id", "length", "segments", "number", "start")
        .join(hot_keys, "key", "left_anti")
        .unionByName(hot_keys, allowMissingColumns=True)
    )
    max_edits = tolerance.sql("other_length")
    edits_before = "abs(other_start - start)"
    edits_after = "abs(other_start - start + length - other_length)"
    # Safe to prune: enough unchanged segments have no more edits than segments on either side.
    position_filter = f"""(other_length < length OR other_length = length AND other < id)
        AND {edits_before} + {edits_after} <= {max_edits} AND {edits_before} <= number AND {edits_after} < segments - number"""
    probe_hits = (
        probes.join(entries, "key")
        .filter(f"crowd IS NOT NULL OR {position_filter}")
        .withColumn("needed", F.expr(f"segments - {max_edits}"))
    )
    min_hits = f"segments - {tolerance.sql('length', 'high')} AS needed"
    hot_segments = index.selectExpr("key", "id", "number", min_hits).join(
        hot_keys, "key"
    )
    grouped = probe_hits.unionByName(hot_segments, allowMissingColumns=True).groupBy(
        *_HIT_KEY
    )
    return grouped.agg(F.count_distinct("number").alias("hits"))


def _find_candidates(
    lines: DataFrame,
    bands: Sequence[_LengthBand],
    shares: int,
    tolerance: EditTolerance,
    crowded_segment: int,
    materialize_result: Materializer,
) -> DataFrame:
    """Return the pairs with enough segment hits and the hot buckets that may contain a match.

    Hits come from :func:`_count_segment_hits`, and a line's hot segments always count as hits. Its
    hot buckets only need to be searched if those segments alone reach the required hit count.
    """

    def count_shard_hits(share: str, materialize_hits: Materializer) -> DataFrame:
        with stored_briefly(lines.sparkSession) as materialize_temp:
            segments, frequent, probes = _find_recurring_keys(
                lines, bands, share, crowded_segment, materialize_temp
            )
            hot_keys = _find_hot_keys(
                _index(frequent, bands, tolerance), crowded_segment
            )
            join_inputs = _index(segments, bands, tolerance), _assign_probes_to_bands(
                probes, bands
            )
            hits = _count_segment_hits(
                *join_inputs, materialize_temp(hot_keys, "crowded-keys"), tolerance
            )
            return materialize_hits(hits, "segment-hits")

    hot_hits_sql = (
        "sum(if(other IS NULL, hits, 0)) OVER (PARTITION BY id, low) AS credit"
    )
    with stored_briefly(lines.sparkSession) as materialize_temp:
        shard_filters = (
            f"{shares} = 1 OR pmod(segment, {shares}) = {n}" for n in range(shares)
        )
        hits = reduce(
            DataFrame.union,
            (
                count_shard_hits(predicate, materialize_temp)
                for predicate in shard_filters
            ),
        )
        candidates = (
            hits.filter("id IS NOT NULL")
            .repartition("id")
            .groupBy(*_HIT_KEY)
            .agg(F.sum("hits").alias("hits"))
            .selectExpr("*", hot_hits_sql)
            .filter("if(other IS NULL, 0, hits) + credit >= needed")
            .drop("credit")
        )
        bucket_probes = hits.filter("id IS NULL").join(
            candidates, _HOT_BUCKET_KEY, "left_semi"
        )
        return materialize_result(candidates.unionByName(bucket_probes), "turn-leads")


def _resolve_candidates(
    candidates: DataFrame,
    lines: DataFrame,
    tolerance: EditTolerance,
    crowded_segment: int,
) -> DataFrame:
    """Verify ``candidates`` and return the ``id`` of every line that matches an earlier one."""
    with stored_briefly(lines.sparkSession) as materialize_temp:
        line_ids = candidates.selectExpr("explode(array(id, other)) AS id").filter(
            "id IS NOT NULL"
        )
        sketches = _build_sketches(
            bloom_semi_join(lines, line_ids, ["id"], line_ids.distinct().count())
        )
        sketches = materialize_temp(sketches, "sketches")
        positions = lines.select("id", "place", "length")
        buckets = materialize_temp(
            _build_hot_buckets(candidates, sketches, tolerance, materialize_temp).join(
                positions, "id"
            ),
            "crowds",
        )
        pairs = materialize_temp(
            _pairs(candidates, positions).unionByName(_pair_with_earliest(buckets)),
            "pairs",
        )
        matched_ids = _verify_matches(
            _filter_by_sketch(pairs, sketches, tolerance), lines, tolerance
        )

        def find_batch_candidates(batch: DataFrame) -> DataFrame:
            with stored_briefly(lines.sparkSession) as materialize_batch:
                members = materialize_batch(
                    batch.join(lines.select("id", "line"), "id"), "crowded-lines"
                )
                with session_settings(lines.sparkSession, _NO_BROADCAST_CONF):
                    batch_pairs = materialize_batch(
                        _by_rare_segments(members, tolerance, materialize_batch),
                        "pairs",
                    )
                return materialize_temp(
                    _filter_by_sketch(batch_pairs, sketches, tolerance),
                    "plausible-pairs",
                )

        buckets = materialize_temp(
            _filter_unresolved_buckets(buckets, matched_ids), "unsettled-crowds"
        )
        if buckets.isEmpty():
            return matched_ids
        # Segmenting a line again costs about as much as this many direct comparisons.
        few_unresolved = F.col("open_lines") <= crowded_segment // 4
        direct_pairs = _filter_by_sketch(
            materialize_temp(
                _pair_unresolved_lines(buckets.filter(few_unresolved)), "pairs"
            ),
            sketches,
            tolerance,
        )
        buckets = buckets.filter(~few_unresolved)
        total_chars = buckets.agg(F.sum("length")).first()[0] or 0
        num_passes = min(ceil(total_chars / HOT_BUCKET_CHARS_PER_PASS), NUM_PASSES)
        batch_results = (
            find_batch_candidates(buckets.filter(f"pmod(crowd, {num_passes}) = {n}"))
            for n in range(num_passes)
        )
        return matched_ids.union(
            _verify_matches(
                reduce(DataFrame.union, batch_results, direct_pairs), lines, tolerance
            )
        )


def _build_sketches(lines: DataFrame) -> DataFrame:
    """Build a bitmap ``sketch`` for each line by hashing each of its trigrams to one bit."""
    bit = f"int(xxhash64({_substring_sql('start', '3')}) & {64 * _SKETCH_WORDS - 1}) AS bit"
    words = (
        f"bit_or(if(shiftright(bit, 6) = {word}, shiftleft(1L, bit & 63), 0L))"
        for word in range(_SKETCH_WORDS)
    )
    return (
        lines.withColumn("points", _code_points())
        .selectExpr("*", "explode(sequence(0, length - 1)) AS start")
        .selectExpr("id", "length", bit)
        .groupBy("id", "length")
        .agg(F.expr(f"array({', '.join(words)}) AS sketch"))
    )


def _sketch_filter_sql(other: str, tolerance: EditTolerance) -> str:
    """Return SQL for whether two sketches allow a match. An edit changes at most three trigrams."""
    max_edits = tolerance.sql("length", f"{other}_length")
    missing_bits = (
        " + ".join(
            f"bit_count({a}[{word}] & ~{b}[{word}])" for word in range(_SKETCH_WORDS)
        )
        for a, b in (("sketch", f"{other}_sketch"), (f"{other}_sketch", "sketch"))
    )
    return f"greatest(3L * abs(length - {other}_length), {', '.join(missing_bits)}) <= 3L * {max_edits}"


def _filter_by_sketch(
    pairs: DataFrame, sketches: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    earlier_sketches = sketches.toDF("earlier", "earlier_length", "earlier_sketch")
    joined = salted_join(pairs, earlier_sketches, ["earlier"], ["id"]).join(
        sketches, "id"
    )
    return joined.filter(_sketch_filter_sql("earlier", tolerance)).select(
        "id", "earlier", "hits"
    )


def _pairs(candidates: DataFrame, positions: DataFrame) -> DataFrame:
    return (
        candidates.filter("crowd IS NULL")
        .join(positions, "id")
        .join(positions.selectExpr("id AS other", "place AS other_place"), "other")
        .selectExpr(
            "if(place > other_place, id, other) AS id",
            "if(place > other_place, other, id) AS earlier",
            "hits",
        )
    )


def _build_hot_buckets(
    candidates: DataFrame,
    sketches: DataFrame,
    tolerance: EditTolerance,
    hold: Materializer,
) -> DataFrame:
    """Return the member lines of each hot bucket.

    In most buckets the lines only share a common phrase. Buckets with at most ``TILE_ROWS`` query
    lines (``sought``) are pruned to the lines whose sketches allow a match with one of them.
    """
    bucket_cols = ["crowd", "zone_width"]
    members = (
        candidates.filter("crowd IS NOT NULL")
        .withColumns(
            {"crowd": F.xxhash64(*_HOT_BUCKET_KEY), "sought": F.isnotnull("id")}
        )
        .groupBy(*bucket_cols, F.coalesce("id", "other").alias("id"))
        .agg(F.max("sought").alias("sought"))
    )
    members = hold(members, "crowd-members")
    large_buckets = (
        members.filter("sought")
        .groupBy("crowd")
        .count()
        .filter(F.col("count") > TILE_ROWS)
    )
    member_sketches = members.join(large_buckets, "crowd", "left_anti").join(
        sketches, "id"
    )
    query_sketches = member_sketches.filter("sought").selectExpr(
        "crowd", "id AS other", "length AS other_length", "sketch AS other_sketch"
    )
    similar_members = (
        member_sketches.join(query_sketches, "crowd")
        .filter(f"id != other AND {_sketch_filter_sql('other', tolerance)}")
        .selectExpr(*bucket_cols, "explode(array(id, other)) AS id")
    )
    return similar_members.distinct().union(
        members.join(large_buckets, "crowd", "left_semi").select(*bucket_cols, "id")
    )


def _filter_unresolved_buckets(buckets: DataFrame, matched_ids: DataFrame) -> DataFrame:
    """Keep the buckets that have an unresolved line other than their earliest.

    Lines not in ``matched_ids`` are flagged ``is_open`` and counted in ``open_lines``. Lines after a
    bucket's last unresolved line are dropped, since they cannot be an earlier match for any.
    """
    flagged = buckets.join(
        matched_ids.withColumn("is_settled", F.lit(True)), "id", "left"
    ).select(*buckets.columns, F.isnull("is_settled").alias("is_open"))
    unresolved_buckets = (
        flagged.groupBy("crowd")
        .agg(
            F.expr("count_if(is_open) AS open_lines"),
            F.expr("max(if(is_open, place, NULL)) AS last_open"),
            F.min("place").alias("earliest"),
        )
        .filter("last_open > earliest")
    )
    remaining = salted_join(flagged, unresolved_buckets, ["crowd"], ["id"]).filter(
        "place <= last_open"
    )
    return remaining.drop("last_open", "earliest")


def _pair_unresolved_lines(buckets: DataFrame) -> DataFrame:
    """Pair each unresolved line with every earlier line in its buckets."""
    earlier_lines = buckets.selectExpr(
        "crowd", "id AS earlier", "place AS earlier_place"
    )
    unresolved = buckets.filter("is_open").select("crowd", "id", "place")
    pairs = salted_join(earlier_lines, unresolved, ["crowd"], ["earlier"]).filter(
        "earlier_place < place"
    )
    return pairs.groupBy("id", "earlier").agg(F.count("*").alias("hits"))


def _pair_with_earliest(buckets: DataFrame) -> DataFrame:
    earliest = buckets.groupBy("crowd").agg(F.min_by("id", "place").alias("earlier"))
    pairs = salted_join(buckets, earliest, ["crowd"], ["id"]).filter("id != earlier")
    return pairs.groupBy("id", "earlier").agg(F.count("*").alias("hits"))


def _by_rare_segments(
    members: DataFrame, tolerance: EditTolerance, hold: Materializer
) -> DataFrame:
    """Find candidate pairs within hot buckets by joining on rare segments.

    Each line uses the segment width whose rarest segments match the fewest substrings.
    """
    widths = sorted(
        {max(tolerance.chars_per_edit * tenths // 10, 1) for tenths in (8, 5, 3, 2)}
    )
    members = members.repartition(get_shuffle_partitions(members), "id").withColumn(
        "points", _code_points()
    )
    members = members.withColumn("width", F.explode(F.lit(widths))).filter(
        "width <= length"
    )
    key = F.expr(f"xxhash64(crowd, zone, {_substring_sql('start', 'width')})").alias(
        "key"
    )
    substrings = (
        members.selectExpr("*", "explode(sequence(0, length - width)) AS start")
        .selectExpr("*", "start div zone_width AS zone")
        .groupBy(key, "id", "place", "length")
        .agg(F.min("start"), F.max("start"))
        .toDF(
            "key",
            "earlier",
            "earlier_place",
            "earlier_length",
            "first_start",
            "last_start",
        )
    )
    substrings = hold(substrings, "crowded-substrings")

    max_shift = tolerance.sql("length")
    zones = f"sequence((start - {max_shift}) div zone_width, (start + {max_shift}) div zone_width)"
    segments = (
        members.filter("is_open")
        .selectExpr("*", f"least(length div width, {max_shift} + 2) AS taken")
        .filter(f"taken > {max_shift}")
        .selectExpr("*", "explode(sequence(0, length - width, width)) AS start")
        .selectExpr("*", f"explode({zones}) AS zone")
        .select(key, "crowd", "id", "place", "length", "width", "taken", "start")
    )
    line_key = ["crowd", "id"]
    width_key = ["crowd", "id", "width"]
    frequency_window = Window.partitionBy(*width_key).orderBy("meets", "start")
    rare_segments = (
        salted_join(segments, substrings.groupBy("key").count(), ["key"], ["id"])
        .repartition(*line_key)
        .withColumn(
            "meets", F.sum("count").over(Window.partitionBy(*width_key, "start"))
        )
        .withColumn("rank", F.dense_rank().over(frequency_window))
        .filter("rank <= taken")
        .withColumn(
            "cost",
            F.struct(F.sum("count").over(Window.partitionBy(*width_key)), "width"),
        )
        .withColumn("least_cost", F.min("cost").over(Window.partitionBy(*line_key)))
        .filter("cost = least_cost")
        .select("key", "crowd", "id", "place", "length", "taken", "start")
    )
    max_edits = tolerance.sql("length", "earlier_length")
    edits_before, edits_after = (
        f"greatest(first_start - ({expected_start}), {expected_start} - last_start, 0)"
        for expected_start in ("start", "start + earlier_length - length")
    )
    position_filter = F.expr(
        f"earlier_place < place AND {edits_before} + {edits_after} <= {max_edits}"
    )
    return (
        tiled_join(
            hold(rare_segments, "rare-segments"), substrings, "key", position_filter
        )
        .groupBy("crowd", "id", "earlier", F.expr(f"taken - {max_edits} AS needed"))
        .agg(F.count_distinct("start").alias("hits"))
        .filter("hits >= needed")
        .select("id", "earlier", "hits")
    )


def _verify_matches(
    candidates: DataFrame, lines: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """Return each ``id`` that matches an ``earlier`` line, trying the pair with most hits first."""
    candidates = materialize(candidates, "candidates")
    top_pairs = candidates.groupBy("id").agg(
        F.expr("max((hits, earlier)).earlier AS earlier")
    )
    matched_ids = _verified(top_pairs, lines, tolerance)
    remaining = (
        candidates.join(matched_ids, "id", "left_anti")
        .select("id", "earlier")
        .subtract(top_pairs)
    )
    remaining = materialize(remaining, "other-candidates")
    return (
        matched_ids
        if remaining.isEmpty()
        else matched_ids.union(_verified(remaining, lines, tolerance))
    )


def _verified(
    pairs: DataFrame, lines: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    line_ids = pairs.selectExpr("explode(array(id, earlier)) AS id")
    lines = bloom_semi_join(
        lines.select("id", "line", "length"), line_ids, ["id"], 2 * pairs.count()
    )
    max_edits = F.expr(tolerance.sql("length", "earlier_length"))
    distance = bounded_edit_distance(
        F.col("line"), F.col("earlier_line"), F.col("edits")
    )
    earlier_lines = lines.toDF("earlier", "earlier_line", "earlier_length")
    text_pairs = (
        salted_join(pairs, earlier_lines, ["earlier"], ["id"])
        .join(lines, "id")
        .withColumn("edits", max_edits)
        .filter("abs(length - earlier_length) <= edits")
    )
    with stored_briefly(lines.sparkSession) as materialize_temp:
        # Materialize the joins first so the large expression is not replanned after each stage.
        comparisons = (
            materialize_temp(text_pairs, "compared-texts")
            # This step is CPU-heavy on little data, so Spark must not coalesce partitions by size.
            .repartition(get_shuffle_partitions(lines), "id", "earlier").select(
                "id", (distance <= F.col("edits")).alias("matches")
            )
        )
        return (
            materialize(comparisons, "comparisons")
            .filter("matches")
            .select("id")
            .distinct()
        )
