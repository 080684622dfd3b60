"""Exact and fuzzy line deduplication across a corpus, in pure Spark SQL.

Two lines are within edit distance ``k`` only if deleting up to ``k`` characters from each can make them equal. Each
line therefore emits its deletion variants as hashed join keys, and the edit distance of each candidate pair is
verified. Three optimizations keep this linear without changing the result:

- Exact duplicates are reduced to their first occurrence up front, with partial aggregation in each task.
- A line that shares none of its ``k + 1`` segments with another line has no near duplicate and emits no variants.
- For each shared variant, a line is paired only with the earliest line that can be within the edit distance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugmart.functions.evaluation import evaluate_each_once, evaluate_once
from plugmart.llm.columns import (
    let,
    running_totals,
    sanitize_text,
    unpack_row,
    pack_row,
)
from plugmart.llm.steps import BROADCAST_BYTES, stored
from plugmart.operators.joins import null_safe_join, lookup_join
from plugmart.parallel import get_shuffle_partitions

MAX_EDITS = 1
MIN_CHARS = 20

_DOCUMENT_KEY = ("doc_id", "text_hash")
_LINE_KEY = (*_DOCUMENT_KEY, "line_number")
_BLOCK_CHARS = 32


def _document_key() -> list[Column]:
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t\v\f\r")) == ""


def _segment_keys(line: Column, length: Column, max_edits: int) -> Column:
    """Return blocking keys such that any two lines within ``max_edits`` share at least one.

    Split the shorter line into ``max_edits + 1`` segments. Some segment ``i`` is unedited and has at most ``i`` edits
    before it and ``max_edits - i`` after it, which limits how far it is shifted in the other line.
    """
    keys = []
    for length_diff in range(max_edits + 1):
        shorter_length = (length - length_diff).cast("long")
        for number in range(max_edits + 1):
            start, end = (
                F.floor(shorter_length * boundary / (max_edits + 1))
                for boundary in (number, number + 1)
            )
            edits_after = max_edits - number
            for shift in range(
                max(-number, length_diff - edits_after),
                min(number, length_diff + edits_after) + 1,
            ):
                keys.append(
                    F.xxhash64(
                        shorter_length,
                        F.lit(number),
                        F.substring(line, start + shift + 1, end - start),
                    )
                )
    return F.array(*keys)


def _first_occurrences(texts: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return the line key and ``segments`` of each distinct non-blank line's first occurrence, without its text."""
    line, length = F.col("line"), F.col("length")
    segments = F.when(
        length >= min_chars, _segment_keys(line, length, max_edits)
    ).alias("segments")
    return (
        texts.select(
            *_DOCUMENT_KEY,
            F.posexplode(F.split(sanitize_text(), "\n")).alias("line_number", "line"),
        )
        .filter(~_is_blank(line))
        .withColumn("length", F.length(line))
        .select(
            F.unhex(F.md5(line)).alias("digest"),
            F.struct(F.isnull("doc_id"), *_LINE_KEY, segments).alias("first"),
        )
        .groupBy("digest")
        .agg(F.min("first").alias("first"))
        .select(*[f"first.{name}" for name in (*_LINE_KEY, "segments")])
    )


def _filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key occurs more than once."""
    duplicate_keys = stored(
        df.groupBy(key).count().filter(F.col("count") > 1).select(key), "shared-keys"
    )
    return lookup_join(df, duplicate_keys, [key], "inner", BROADCAST_BYTES)


def _find_candidate_lines(texts: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Return the distinct lines that share a segment, with their text and a ``rank`` increasing in corpus order."""
    matches = _filter_duplicate_keys(
        first_occurrences.select(
            *_LINE_KEY, F.explode(F.array_distinct("segments")).alias("segment")
        ),
        "segment",
    )
    line_numbers = stored(
        matches.groupBy(*_DOCUMENT_KEY).agg(
            F.collect_set("line_number").alias("numbers")
        ),
        "suspect-places",
    )

    def select_lines(lines: Column) -> Column:
        return F.transform(
            "numbers",
            lambda number: F.struct(
                number.alias("line_number"), lines[number].alias("line")
            ),
        )

    return (
        lookup_join(texts, line_numbers, _DOCUMENT_KEY, "inner", BROADCAST_BYTES)
        .select(
            *_DOCUMENT_KEY, F.inline(let(F.split(sanitize_text(), "\n"), select_lines))
        )
        .distinct()
        .orderBy(*map(F.asc_nulls_last, _LINE_KEY))
        .withColumn("rank", F.monotonically_increasing_id())
    )


def _block_hash(block: Column, number: Column) -> Column:
    return F.when(block == "", 0).otherwise(F.xxhash64(number, block))


def _deletion_variants(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return each line's ``rank`` with the hash of every deletion ``variant`` and its deletion positions (``gaps``).

    A string's hash is the XOR of its block hashes. A deletion leaves earlier blocks unchanged and shifts later ones
    by one character, so prefix XORs give each variant's hash without materializing the string.
    Only the deletions before the last are applied to the strings themselves.
    """
    line = F.col("line")
    gaps = F.col("gaps")
    gap = F.col("gap")
    min_gap = F.coalesce(F.array_max(gaps), F.lit(0))
    repartitioned = candidates.repartition(
        get_shuffle_partitions(candidates.sparkSession), "rank"
    )
    variants = frontier = repartitioned.select(
        "rank", "line", F.array().cast("array<int>").alias("gaps")
    )
    for _ in range(max_edits - 1):
        frontier = frontier.withColumn(
            "gap", F.explode(F.sequence(F.lit(0), F.length(line) - 1))
        ).filter(gap >= min_gap)
        frontier = frontier.select(
            "rank", F.overlay(line, F.lit(""), gap + 1, 1), F.array_append(gaps, gap)
        )
        frontier = frontier.toDF(*variants.columns)
        variants = variants.union(frontier)

    def append_next_character(block: Column, number: Column) -> Column:
        return F.concat_ws("", block, F.left(F.get("blocks", number + 1), F.lit(1)))

    def xor(left: Column, right: Column) -> Column:
        return left.bitwiseXOR(right)

    def xor_reduce(hashes_col: str) -> Column:
        return F.aggregate(hashes_col, F.lit(0).cast("long"), xor)

    def build_window_struct(window: Column, number: Column) -> Column:
        other_blocks_hash = xor(
            F.col("all_moved"), xor(F.get("changes", number), F.get("moved", number))
        )
        return F.struct(
            number.alias("number"),
            window.alias("window"),
            other_blocks_hash.alias("others"),
        )

    block_hashes = evaluate_each_once(
        plain=F.transform("blocks", _block_hash),
        moved=F.transform(
            "windows",
            lambda window, number: _block_hash(F.substr(window, F.lit(2)), number),
        ),
    )
    xor_totals = evaluate_each_once(
        whole=xor_reduce("plain"),
        all_moved=xor_reduce("moved"),
        changes=running_totals(F.zip_with("plain", "moved", xor), xor),
    )
    number, step = F.col("number"), F.col("step")
    # Step -1 means no deletion and is emitted once per line.
    first_step = F.when((number == 0) & (F.size(gaps) == 0), -1).otherwise(0)
    edited_block_hash = _block_hash(F.overlay("window", F.lit(""), step + 1, 1), number)
    return (
        variants.select(
            "rank",
            "gaps",
            evaluate_once(
                F.regexp_extract_all(line, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
            ),
        )
        .toDF("rank", "gaps", "blocks")
        .withColumn(
            "windows", evaluate_once(F.transform("blocks", append_next_character))
        )
        .select("rank", "gaps", "windows", block_hashes)
        .select("*", xor_totals)
        .select(
            "rank",
            "gaps",
            "whole",
            F.inline(F.transform("windows", build_window_struct)),
        )
        .withColumn(
            "step",
            F.explode(
                F.sequence(
                    first_step, F.least(F.length("window"), F.lit(_BLOCK_CHARS)) - 1
                )
            ),
        )
        .withColumn("gap", number * _BLOCK_CHARS + step)
        .filter((step < 0) | (gap >= min_gap))
        .select(
            "rank",
            F.when(step < 0, F.col("whole"))
            .otherwise(xor(F.col("others"), edited_block_hash))
            .alias("variant"),
            F.when(step < 0, gaps)
            .otherwise(F.concat(gaps, F.array(gap)))
            .alias("gaps"),
        )
    )


def _candidate_pairs(variants: DataFrame, max_edits: int) -> DataFrame:
    """Pair each line's ``rank`` with that of the earliest ``partner`` within ``max_edits``, for each variant.

    When two lines have a gap at the same position of a variant, the two deletions count as one substitution. The
    join key is therefore the variant plus the common gaps, and two lines match if the gaps of one plus the remaining
    gaps of the other total at most ``max_edits``.
    """
    gaps, gap_mask = F.col("gaps"), F.col("choice")
    common_gaps = F.filter(gaps, lambda _, index: F.getbit(gap_mask, index) == 1)
    keyed_variants = stored(
        _filter_duplicate_keys(variants, "variant")
        .withColumn(
            "choice",
            F.explode(F.sequence(F.lit(0), F.pow(2, F.size(gaps)).cast("int") - 1)),
        )
        .select(
            "rank",
            F.xxhash64("variant", common_gaps).alias("meeting"),
            (max_edits - F.size(gaps)).alias("spare"),
            (F.size(gaps) - F.bit_count(gap_mask)).alias("remaining"),
        ),
        "meetings",
    )
    min_ranks = [
        F.min(F.when(F.col("remaining") <= edit_budget, F.col("rank")))
        for edit_budget in range(max_edits + 1)
    ]
    min_ranks_by_key = stored(
        keyed_variants.groupBy("meeting").agg(F.array(*min_ranks).alias("earliest")),
        "earliest",
    )
    return (
        lookup_join(
            keyed_variants, min_ranks_by_key, ["meeting"], "inner", BROADCAST_BYTES
        )
        .select("rank", F.get("earliest", "spare").alias("partner"))
        .filter(F.col("partner") < F.col("rank"))
        .distinct()
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two strings, using binary search."""

    def binary_search(max_length: Column) -> Column:
        def extend_prefix(length: Column, step: Column) -> Column:
            is_match = (step <= max_length - length) & (
                F.left(left, length + step) == F.left(right, length + step)
            )
            return F.when(is_match, length + step).otherwise(length)

        return F.aggregate(
            F.lit([1 << power for power in range(30, -1, -1)]), F.lit(0), extend_prefix
        )

    return let(F.least(F.length(left), F.length(right)), binary_search)


def _find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the keys of the lines verified to be within ``max_edits`` of an earlier line."""
    pairs = stored(
        _candidate_pairs(_deletion_variants(candidates, max_edits), max_edits),
        "line-pairs",
    )
    partners = candidates.select(
        F.col("rank").alias("partner"), F.col("line").alias("other")
    )
    joined = lookup_join(pairs, partners, ["partner"], "inner").join(candidates, "rank")
    # Strip the common prefix and suffix: they don't affect the edit distance, but make it slow on long lines.
    for _ in range(2):
        joined = joined.withColumn(
            "common",
            evaluate_once(_common_prefix_length(F.col("line"), F.col("other"))),
        )
        joined = joined.withColumns(
            {
                name: F.reverse(F.substr(name, F.col("common") + 1))
                for name in ("line", "other")
            }
        )
    return joined.filter(F.levenshtein("line", "other", max_edits) >= 0).select(
        *_LINE_KEY
    )


def _rewrite_documents(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return each packed ``row`` with its deduplicated text (``remaining``).

    ``n_lines`` and ``n_kept`` count the non-blank lines before and after deduplication.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError(
            "The edit bound must be at least zero and less than the least length."
        )
    texts = docs.select(*_document_key(), "text")
    first_occurrences = stored(
        _first_occurrences(texts, max_edits, min_chars), "first-lines"
    )
    line_flags = first_occurrences.select(*_LINE_KEY, F.lit(False).alias("is_near"))
    if max_edits:
        near_duplicates = _find_near_duplicate_lines(
            stored(_find_candidate_lines(texts, first_occurrences), "suspect-lines"),
            max_edits,
        )
        line_flags = line_flags.union(
            stored(near_duplicates, "near-lines").withColumn("is_near", F.lit(True))
        )
    near_duplicate_numbers = F.collect_set(
        F.when(F.col("is_near"), F.col("line_number"))
    )
    retained_lines = line_flags.groupBy(*_DOCUMENT_KEY).agg(
        F.array_except(F.collect_list("line_number"), near_duplicate_numbers).alias(
            "kept"
        )
    )

    lines = F.col("lines")
    blank_line_numbers = F.filter(
        F.sequence(F.lit(0), F.size(lines) - 1), lambda number: _is_blank(lines[number])
    )
    deduped_text = F.array_join(
        F.transform(
            F.sort_array(F.concat("kept", "blanks")), lambda number: lines[number]
        ),
        "\n",
    )
    return (
        null_safe_join(
            docs.select(pack_row(docs), *_document_key()),
            retained_lines,
            _DOCUMENT_KEY,
            "left",
        )
        .select(
            "row",
            evaluate_each_once(
                lines=F.split(sanitize_text("row.text"), "\n"),
                kept=F.coalesce("kept", F.array()),
            ),
        )
        .withColumn("blanks", blank_line_numbers)
        .select(
            "row",
            F.when(F.col("row.text").isNotNull(), deduped_text).alias("remaining"),
            (F.size(lines) - F.size("blanks")).cast("long").alias("n_lines"),
            F.size("kept").cast("long").alias("n_kept"),
        )
    )


def dedup_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove duplicate lines from ``text``, adding the original non-blank line count ``n_lines`` and ``n_removed``.

    A line is removed if any earlier line, retained or not, equals it or is within ``max_edits`` character insertions,
    deletions and substitutions. Lines shorter than ``min_chars`` only match exactly. Lines are split on line feeds and
    ordered by ``doc_id`` (nulls last), then by a hash of the document's text, then by line number.

    Blank lines are preserved, so null and empty texts are unchanged. Lines are compared in full, whatever their
    length. Rows with the same ``doc_id`` and text count as one document, and each gets the same result. Output
    columns overwrite existing columns with the same name.
    """
    n_lines = F.col("n_lines")
    rewritten = _rewrite_documents(docs, max_edits, min_chars)
    return unpack_row(
        rewritten,
        text=F.col("remaining"),
        n_lines=n_lines,
        n_removed=n_lines - F.col("n_kept"),
    )


def drop_duplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Like ``dedup_lines``, but add no columns and drop the documents that lose all their non-blank lines."""
    rewritten = _rewrite_documents(docs, max_edits, min_chars).filter(
        (F.col("n_kept") > 0) | (F.col("n_lines") == 0)
    )
    return unpack_row(rewritten, text=F.col("remaining"))
