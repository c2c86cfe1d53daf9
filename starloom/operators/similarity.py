"""An exact edit-distance self-join that uses signature blocking to avoid all-pairs comparison within a group."""

from __future__ import annotations

from functools import partial
from itertools import combinations_with_replacement, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    least,
    levenshtein,
    lit,
    pmod,
    reverse,
    sequence,
    split,
    substr,
    substring,
    when,
    xxhash64,
    zip_with,
)

from starloom.functions.literals import array_literal
from starloom.operators.frames import union_all
from starloom.operators.gathering import repartition_by_keys
from starloom.operators.lookup import lookup
from starloom.operators.profiling import key_counts
from starloom.sources.scratch import materialise

# Above this group size, matching on one segment yields too many candidates, so three segments must match.
LARGE_GROUP_THRESHOLD = 256
# A signature that indexes more than HOT_SIGNATURE texts is split up to SPLITS times, then salted.
HOT_SIGNATURE, SPLITS = 256, 2
# Groups up to this size with no hot signatures are matched within a single task.
LOCAL_GROUP = 4096


class Alignment(NamedTuple):
    """An alignment of two texts: the unedited segments, the offset of each, and the change in length."""

    kept: tuple[int, ...]
    shifts: tuple[int, ...]
    growth: int


def find_similar_pairs(
    rows: DataFrame,
    group: str,
    text: str,
    max_edits: int,
    crowded: int = LARGE_GROUP_THRESHOLD,
    hot: int = HOT_SIGNATURE,
) -> DataFrame:
    """Return the unique pairs of distinct texts in each ``group`` with an edit distance of at most ``max_edits``.

    The output columns are ``group``, ``text_a``, ``text_b`` and ``edit_distance``. If a text is split into
    ``max_edits + n`` segments, at least n survive any edits within the limit. Each text is therefore indexed by
    every combination of n segments, and probes for texts of equal or shorter length at every offset those
    segments could have shifted to. Edit distance is computed only for these candidate pairs. A larger n costs
    more signatures per text but yields far fewer false positives, which pays off in groups larger than ``crowded``.

    Texts with a long common substring still share a signature. If it indexes more than ``hot`` texts, it is split
    by building signatures on the uncovered remainder, which contains all the edits. Signatures that are still hot
    are salted to spread them across tasks.

    Each text has tens to hundreds of signatures, so moderately sized groups shuffle only their texts, then build
    and match signatures within the partition. Signatures are shuffled only for large or skewed groups.
    """
    texts = materialise(
        rows.select(group, text).toDF("group", "text").dropna().distinct()
    )
    sized = lookup(
        texts, key_counts(texts, ["group"], "size"), "group", few_matches=True
    )
    size = col("size")
    sized = materialise(
        sized.filter(size > 1).withColumn(
            "intact", when(size > crowded, 3).otherwise(1)
        )
    )

    candidates = [
        texts.limit(0).select(
            "group", col("text").alias("text_a"), col("text").alias("text_b")
        )
    ]
    to_shuffle = []
    for intact, is_local, text_count, max_group_size in (
        sized.groupBy("intact", size <= LOCAL_GROUP)
        .agg(count("*"), F.max(size))
        .collect()
    ):
        members = sized.filter(
            (col("intact") == intact) & ((size <= LOCAL_GROUP) == is_local)
        )
        add_signatures = partial(
            _build_initial_signatures, max_edits=max_edits, intact=intact
        )
        if not is_local:
            to_shuffle.append(add_signatures(members))
            continue
        n_signatures = text_count * len(_enumerate_alignments(max_edits, intact))
        if max_group_size > hot:
            hot_groups = _find_hot_groups(
                add_signatures(repartition_by_keys(members, ["group"], n_signatures)),
                hot,
            )
            if not hot_groups.isEmpty():
                to_shuffle.append(
                    add_signatures(
                        materialise(members.join(hot_groups, "group", "left_semi"))
                    )
                )
                members = members.join(hot_groups, "group", "left_anti")
        candidates.append(
            _match_within_partitions(
                add_signatures(repartition_by_keys(members, ["group"], n_signatures))
            )
        )
    if to_shuffle:
        candidates.append(_match_with_shuffle(union_all(to_shuffle), max_edits, hot))

    distance = levenshtein("text_a", "text_b", max_edits)
    is_ordered = (F.length("text_a") < F.length("text_b")) | (
        col("text_a") < col("text_b")
    )
    return (
        union_all(candidates)
        .filter(is_ordered & (distance >= 0))
        .select(
            col("group").alias(group),
            "text_a",
            "text_b",
            distance.alias("edit_distance"),
        )
        .distinct()
    )


def _build_initial_signatures(
    texts: DataFrame, max_edits: int, intact: int
) -> DataFrame:
    initial = texts.withColumns(
        {"rest": col("text"), "signature": xxhash64("group"), "role": lit(None)}
    )
    return _build_signatures(initial, max_edits, intact)


def _find_hot_groups(signatures: DataFrame, hot: int) -> DataFrame:
    index_counts = key_counts(
        signatures.filter("role = 'filed'"), ["group", "signature"], "filed"
    )
    return materialise(
        index_counts.filter(col("filed") > hot).select("group").distinct()
    )


def _match_within_partitions(signatures: DataFrame) -> DataFrame:
    """Pair indexed texts (``text_a``) with probes (``text_b``) by signature. Expects input partitioned by group."""
    is_indexed = col("role") == "filed"
    indexed_texts = collect_list(when(is_indexed, col("text"))).over(
        Window.partitionBy("signature", "group")
    )
    probes = signatures.withColumn("filed", indexed_texts).filter(~is_indexed)
    return probes.select(
        "group", explode("filed").alias("text_a"), col("text").alias("text_b")
    )


def _match_with_shuffle(signatures: DataFrame, max_edits: int, hot: int) -> DataFrame:
    """Return candidate pairs for groups of any size, splitting and salting hot signatures."""
    join_inputs = []
    for depth in range(SPLITS + 1):
        index_counts = key_counts(
            signatures.filter("role = 'filed'"), ["signature"], "filed"
        )
        hot_signatures = materialise(index_counts.filter(col("filed") > hot))
        if depth == SPLITS or hot_signatures.isEmpty():
            join_inputs.append(_salt_hot_signatures(signatures, hot_signatures, hot))
            break
        join_inputs.append(signatures.join(hot_signatures, "signature", "left_anti"))
        hot_rows = materialise(
            signatures.join(hot_signatures, "signature", "left_semi")
        )
        signatures = _build_signatures(
            materialise(_strip_common_affixes(hot_rows)), max_edits, 3
        )

    index_counts, probes = (
        union_all(join_inputs).filter(expr("role = 'filed'") == side)
        for side in (True, False)
    )
    # Force a sort-merge join: the planner misses the row fan-out from signatures and would broadcast too much data.
    index_side = index_counts.select(
        "group", "signature", col("text").alias("text_a")
    ).hint("merge")
    probe_side = probes.select("group", "signature", col("text").alias("text_b"))
    return probe_side.join(index_side, ["group", "signature"]).drop("signature")


def _enumerate_alignments(max_edits: int, intact: int) -> set[Alignment]:
    """Return all alignments to a text at least as long. An edit changes its segment's length by -1, 0 or 1."""
    segments = range(max_edits + intact)
    alignments = set()
    for edits in combinations_with_replacement(
        product(segments, (-1, 0, 1)), max_edits
    ):
        edited = {segment for segment, _ in edits}
        unedited = tuple(segment for segment in segments if segment not in edited)[
            :intact
        ]
        shifts = tuple(
            sum(delta for segment, delta in edits if segment < position)
            for position in unedited
        )
        alignments.add(Alignment(unedited, shifts, sum(delta for _, delta in edits)))
    return {alignment for alignment in alignments if alignment.growth >= 0}


def _build_signatures(texts: DataFrame, max_edits: int, intact: int) -> DataFrame:
    """Emit one row per text and alignment of ``rest``, hashing the shorter text's required segments into the signature.

    ``role`` is ``filed`` for index rows. For probe rows, it is the length difference to the texts being probed.
    An existing role is preserved.
    """
    alignments = sorted(_enumerate_alignments(max_edits, intact))
    index_alignments = sorted(
        {Alignment(unedited, (0,) * intact, 0) for unedited, _, _ in alignments}
    )
    alignment_array = array_literal(
        [{**alignment._asdict(), "takes": "filed"} for alignment in index_alignments]
        + [
            {**alignment._asdict(), "takes": str(alignment.growth)}
            for alignment in alignments
        ],
        "struct<kept: array<int>, shifts: array<int>, growth: int, takes: string>",
    )
    length = col("length") - col("growth")
    covered = []
    uncovered = []
    prev_end = lit(0)
    for i in range(intact):
        segment, shift = col("kept")[i], col("shifts")[i]
        start, end = (
            (bound * length / (max_edits + intact)).cast("int") + shift
            for bound in (segment, segment + 1)
        )
        covered += [segment, substring("rest", start + 1, end - start)]
        uncovered.append(substring("rest", prev_end + 1, start - prev_end))
        prev_end = end
    aligned = texts.withColumn("length", F.length("rest")).select(
        "*", inline(alignment_array)
    )
    return aligned.filter(
        (coalesce("role", "takes") == col("takes")) & (length >= 0)
    ).select(
        "group",
        "text",
        col("takes").alias("role"),
        xxhash64("signature", length, *covered).alias("signature"),
        concat(*uncovered, substr("rest", prev_end + 1)).alias("rest"),
    )


def _strip_common_affixes(hot_rows: DataFrame) -> DataFrame:
    """Strip each signature's common prefix and suffix from ``rest``, then deduplicate signatures by content."""
    remainder = col("rest")
    reversed_remainder = reverse("rest")
    affix_lengths = hot_rows.groupBy("signature").agg(
        _common_prefix_length(F.min(remainder), F.max(remainder)).alias("start"),
        _common_prefix_length(
            F.min(reversed_remainder), F.max(reversed_remainder)
        ).alias("end"),
        F.min(F.length(remainder)).alias("shortest"),
    )
    common_length = least(col("start") + col("end"), col("shortest"))
    with_lengths = lookup(
        hot_rows, materialise(affix_lengths), "signature", few_matches=True
    )
    middle = substring(remainder, col("start") + 1, F.length(remainder) - common_length)
    trimmed = with_lengths.withColumn("rest", middle).select(hot_rows.columns)
    checksums = trimmed.groupBy("signature").agg(
        F.sum(xxhash64("group", "text", "role", "rest").cast("decimal(20)")).alias(
            "content"
        )
    )
    unique_signatures = materialise(
        checksums.groupBy("content").agg(F.min("signature").alias("signature"))
    )
    return trimmed.join(unique_signatures, "signature", "left_semi").repartition(
        _partitions(hot_rows), "text"
    )


def _common_prefix_length(min_text: Column, max_text: Column) -> Column:
    """Return the length of two strings' common prefix, which every string that sorts between them also shares."""
    char_matches = zip_with(
        split(min_text, ""),
        split(max_text, ""),
        lambda left, right: left.eqNullSafe(right),
    )
    return least(
        array_position(array_append(char_matches, False), False) - 1, F.length(min_text)
    ).cast("int")


def _salt_hot_signatures(
    signatures: DataFrame, hot_signatures: DataFrame, bucket_size: int
) -> DataFrame:
    """Spread each hot signature's index rows across salt buckets and replicate its probe rows to every bucket."""
    n_buckets = least(
        ceil(coalesce("filed", lit(1)) / bucket_size), lit(4 * _partitions(signatures))
    )
    index_salt = when(col("role") == "filed", array(pmod(xxhash64("text"), n_buckets)))
    salted = signatures.join(hot_signatures, "signature", "left")
    salted = salted.withColumn(
        "tile", explode(index_salt.otherwise(sequence(lit(0), n_buckets - 1)))
    )
    return salted.withColumn("signature", xxhash64("signature", "tile")).select(
        signatures.columns
    )


def _partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
