"""Test that line deduplication removes the same lines as a brute-force pairwise comparison."""

import random

import pytest
from pyspark.sql import functions as F

from plugmart.llm import queries
from plugmart.llm.columns import running_totals
from plugmart.llm.lines import dedup_lines, drop_duplicate_lines
from tests.llm.texts import (
    apply_random_edits,
    edit_distance,
    create_documents,
    random_text,
)
from tests.support import (
    assert_rows,
    evaluate,
    executed_plan,
    create_dataframe,
    read_table_rows,
)


def brute_force_line_dedup(
    texts: list[str], max_edits: int, min_chars: int
) -> list[tuple]:
    def is_near_duplicate(left: str, right: str) -> bool:
        comparable = (
            min(len(left), len(right)) >= min_chars
            and abs(len(left) - len(right)) <= max_edits
        )
        return left == right or (comparable and edit_distance(left, right) <= max_edits)

    seen_lines, results = set(), []
    for doc_id, text in enumerate(texts):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            if not line.strip() or not any(
                is_near_duplicate(line, other) for other in seen_lines
            ):
                retained_lines.append(line)
            seen_lines.update([line] if line.strip() else [])
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                sum(bool(line.strip()) for line in lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def test_running_totals_span_chunks(spark):
    arrays = [[], [5], [1] * 64, list(range(200))]
    totals = evaluate(
        spark,
        lambda numbers: running_totals(numbers, lambda a, b: a + b),
        arrays,
        "array<long>",
    )
    assert totals == [
        [sum(numbers[:end]) for end in range(len(numbers) + 1)] for numbers in arrays
    ]


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_dedup_lines_matches_brute_force(spark, max_edits):
    # Synthetic lines and randomly edited copies, with lengths near the minimum length and the hash block boundaries.
    rng = random.Random(max_edits)
    alphabet = "abé😀 \r"
    base_lines = [
        "".join(rng.choices(alphabet, k=length))
        for length in (3, 6, 7, 8, 20, 31, 32, 33, 34, 63, 64, 65, 66)
    ]
    lines = [
        "".join(
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 3), alphabet)
        )
        for _ in range(240)
    ]
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    assert_rows(
        dedup_lines(create_documents(spark, texts), max_edits, 7),
        brute_force_line_dedup(texts, max_edits, 7),
    )


def test_handles_edge_case_rows(spark):
    long_line = random_text(random.Random(0), 20_000)
    footer = "Made-up footer, revision 1."
    rows = [
        (None, f"{footer}\nno id", "no id", 2, 1),
        (1, None, None, 0, 0),
        (2, "", "", 0, 0),
        (3, f"\n \t\n{footer}\n\n{footer}\n", f"\n \t\n{footer}\n\n", 2, 1),
        (4, f"twice\n{footer.replace('1', '2')}", "twice", 2, 1),
        (4, f"twice\n{footer.replace('1', '2')}", "twice", 2, 1),
        (5, long_line, long_line, 1, 0),
        (6, f"{long_line[:70_000]}!{long_line[70_000:]}", "", 1, 1),
        (7, f"!{long_line}!", f"!{long_line}!", 1, 0),
    ]
    docs = create_dataframe(
        spark, "doc_id long, text string", [row[:2] for row in rows]
    )
    docs = docs.withColumns(
        {name: F.lit(0) for name in ("n_lines", "row", "kept", "text_hash")}
    )
    deduplicated = dedup_lines(docs)
    assert_rows(
        deduplicated,
        [
            (doc_id, text, num_lines, 0, 0, 0, num_removed)
            for doc_id, _, text, num_lines, num_removed in rows
        ],
    )
    assert "Python" not in executed_plan(deduplicated)


def test_drops_documents_with_only_duplicate_lines(spark):
    docs = create_documents(spark, ["a\nb", "b\n\na", "b\nc", "", None])
    assert_rows(
        drop_duplicate_lines(docs, max_edits=0),
        [(0, "a\nb"), (2, "c"), (3, ""), (4, None)],
    )


def test_handles_empty_input(spark):
    assert_rows(dedup_lines(create_documents(spark, [])), [])


def test_corpus_query_leaves_unique_lines_and_removes_only_exact_or_near_duplicates(
    spark, sample_dir
):
    docs = read_table_rows(sample_dir, "documents")
    rows = queries.deduplicated_lines(spark, sample_dir).collect()
    before = {line for doc in docs for line in doc["text"].split("\n") if line.strip()}
    after = [line for row in rows for line in row.text.split("\n") if line.strip()]
    assert (
        len(rows) == len(docs)
        and len(after) == len(set(after))
        and before >= set(after)
    )
    for line in before - set(after):
        candidates = (
            other
            for other in before - {line}
            if other[:9] == line[:9] or other[-9:] == line[-9:]
        )
        assert any(
            abs(len(other) - len(line)) <= 1 and edit_distance(line, other) == 1
            for other in candidates
        )
