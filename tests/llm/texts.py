"""Synthetic test texts and reference implementations used to compute expected results."""

import random
from pathlib import Path

from plugmart.llm import corpus
from tests.support import create_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic texts covering whitespace, Unicode scripts and special tokens on which tokenizers and splitters differ.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  \t\r\n\v\f ",
    "a",
    "it's we'LL ''s 'tis  'd x've'm'",
    "two  blanks,   three\n\n and\u00a0\u2003wide\u3000 ones \u0085x\x1cy ",
    "<|endoftext|> <s>x</s> a<|endoftext|><|endoftext|>  <|endoftext",
    "▁looks like▁▁a blank▁",
    "\ufeffnul\0byte \ufffd 😀👩\u200d👩\u200d👧 é e\u0301 İ ß 日本語のテキスト ٣٤ ½ 12345",
    "aaaaaaaaaaaaa ......... ----------  00000000" + " " * 37,
]


def byte_tokenizer() -> str:
    return corpus.get_tokenizer_path(corpus.BYTE_TOKENIZER)


def piece_tokenizer() -> str:
    return corpus.get_tokenizer_path(corpus.PIECE_TOKENIZER)


def read_query_sql(query) -> str:
    """Read the ``.sql`` file named after the query function from its module's directory."""
    return (
        Path(query.__code__.co_filename)
        .with_name(f"{query.__name__}.sql")
        .read_text(encoding="utf-8")
    )


def create_documents(spark, texts):
    """Create a DataFrame of ``doc_id`` and ``text``, with IDs starting at zero."""
    return create_dataframe(spark, "doc_id long, text string", enumerate(texts))


def random_words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(random_words(rng, num_words, alphabet))


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate texts that mix random substrings of the edge cases with random Unicode characters."""
    rng = random.Random(1)
    source = "".join(filter(None, EDGE_CASE_TEXTS))

    def random_fragment() -> str:
        start = rng.randrange(len(source))
        random_char = chr(
            rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x33000)])
        )
        return rng.choice(
            [source[start : start + rng.randint(1, 14)], random_char, " ", "'"]
        )

    return [
        "".join(random_fragment() for _ in range(rng.randint(1, 12)))
        for _ in range(count)
    ]


def apply_random_edits(rng: random.Random, items, num_edits: int, replacements) -> list:
    """Return a copy of ``items`` with ``num_edits`` random insertions, deletions or substitutions."""
    items = list(items)
    for _ in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(len(items) + 1), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        items[position : position + num_removed] = rng.choices(
            replacements, k=num_added
        )
    return items


def edit_distance(pattern: str, text: str, anywhere: bool = False) -> int:
    """Return the Levenshtein distance from pattern to text, or to its closest substring if ``anywhere`` is set."""
    costs = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, 1):
        prev_costs, costs = costs, [i]
        for j, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (pattern_char != text_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs) if anywhere else costs[-1]
