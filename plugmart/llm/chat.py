"""Format chat turns as training texts with a loss mask, using only native Spark expressions.

The chat template is::

    <s>[SYS]rules[/SYS][INST]question[MORE]and another[/INST][ANSWER]reply</s>[ROLE]tool[SAYS]output[/ROLE]

Consecutive turns with the same role form one message, separated by ``[MORE]``. A marker inside a text or role is
escaped by inserting a backslash after its first character, in addition to any already there. This prevents marker
injection, leaves all other text unchanged, and lets the turns be parsed back losslessly.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugmart.functions.evaluation import evaluate_once
from plugmart.llm.columns import let, running_totals, sanitize_text

LOSS_ROLE = "assistant"

_BEGIN, _MORE = "<s>", "[MORE]"
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    LOSS_ROLE: ("[ANSWER]", "</s>"),
}
_ROLE = "[ROLE]"
_SAYS = "[SAYS]"
_END_ROLE = "[/ROLE]"
_CLOSING_MARKERS = [*[closing for _, closing in _ROLE_MARKERS.values()], _END_ROLE]
MARKERS = [
    _BEGIN,
    _MORE,
    _ROLE,
    _SAYS,
    *[opening for opening, _ in _ROLE_MARKERS.values()],
    *_CLOSING_MARKERS,
]

_MARKER_START = (
    "("
    + "|".join(
        rf"{re.escape(marker[0])}(?=\\*+{re.escape(marker[1:])})" for marker in MARKERS
    )
    + ")"
)


def escape(text: Column) -> Column:
    """Escape every template marker in the text."""
    return F.regexp_replace(text, rf"(?=[<\[]){_MARKER_START}", r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return F.regexp_replace(text, rf"(?=[<\[]\\){_MARKER_START}\\", "$1")


def _role_marker(role: Column, side: int, default: Column) -> Column:
    return F.coalesce(
        *[
            F.when(role == name, markers[side])
            for name, markers in _ROLE_MARKERS.items()
        ],
        default,
    )


def _group_messages(turns: Column) -> Column:
    """Group sorted turns into runs of the same role, each with its ``texts`` and its opening and closing markers."""

    def build_message(start: Column, end: Column) -> Column:
        role = F.element_at(turns, start)["role"]
        return F.struct(
            _role_marker(
                role, 0, F.concat(F.lit(_ROLE), escape(role), F.lit(_SAYS))
            ).alias("opening"),
            F.transform(
                F.slice(turns, start, end - start), lambda turn: escape(turn["text"])
            ).alias("texts"),
            _role_marker(role, 1, F.lit(_END_ROLE)).alias("closing"),
        )

    def is_run_start(position: Column) -> Column:
        return ~F.get(turns, position - 1)["role"].eqNullSafe(
            F.get(turns, position - 2)["role"]
        )

    def build_messages(starts: Column) -> Column:
        return F.zip_with(
            starts,
            F.array_append(F.slice(starts, 2, F.size(starts)), F.size(turns) + 1),
            build_message,
        )

    return let(
        F.filter(F.sequence(F.lit(1), F.size(turns)), is_run_start), build_messages
    )


def _parts(message: Column) -> Column:
    """Return three strings for each turn of a message: its leading marker, its text and its trailing marker."""

    def add_markers(text: Column, index: Column) -> Column:
        prefix = F.when(index == 0, message["opening"]).otherwise(_MORE)
        return F.array(
            prefix,
            text,
            F.when(index == F.size(message["texts"]) - 1, message["closing"]).otherwise(
                ""
            ),
        )

    return F.flatten(F.transform(message["texts"], add_markers))


def format_conversations(
    turns: DataFrame, turns_per_row: int | None = None
) -> DataFrame:
    """Return one row per ``conv_id`` with the ``formatted`` text, ``n_messages`` and the ``loss_spans`` to train on.

    A span gives the ``start`` and ``end`` of one assistant text in code points, end exclusive. Turns are ordered
    by ``turn`` with nulls last, then by role and text. A null role or text is treated as empty, duplicate rows are
    kept as separate turns, rows with a null ``conv_id`` form one conversation, and other columns are ignored.

    Each output row must fit in one task. For unbounded conversations, ``turns_per_row`` splits each into one row
    per ``part`` of that many turn numbers, and the parts are distributed across the cluster.
    """
    keys = [
        F.col("conv_id"),
        *(
            [F.floor(F.col("turn") / turns_per_row).alias("part")]
            if turns_per_row
            else []
        ),
    ]
    turn_struct = F.struct(
        F.isnull("turn").alias("last"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    conversations = turns.groupBy(*keys).agg(
        F.collect_list(turn_struct).alias("unsorted")
    )
    part_lengths = F.transform("parts", lambda part: F.length(part).cast("long"))

    def build_loss_span(turn: Column, index: Column) -> Column:
        start, end = (
            F.get("offsets", 3 * index + step) + len(_BEGIN) for step in (1, 2)
        )
        return F.when(
            turn["role"] == LOSS_ROLE, F.struct(start.alias("start"), end.alias("end"))
        )

    return (
        conversations.withColumn("turns", evaluate_once(F.sort_array("unsorted")))
        .withColumn("messages", evaluate_once(_group_messages(F.col("turns"))))
        .withColumn("parts", evaluate_once(F.flatten(F.transform("messages", _parts))))
        .withColumn(
            "offsets",
            evaluate_once(
                running_totals(part_lengths, lambda acc, length: acc + length)
            ),
        )
        .select(
            *conversations.columns[:-1],
            F.concat(F.lit(_BEGIN), F.array_join("parts", "")).alias("formatted"),
            F.size("messages").cast("long").alias("n_messages"),
            F.array_compact(F.transform("turns", build_loss_span)).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and ``text`` of every turn."""

    def parse_message(message: Column) -> Column:
        cases = [
            (message.startswith(opening), name, opening)
            for name, (opening, _) in _ROLE_MARKERS.items()
        ]
        says_pos = F.instr(message, _SAYS)
        custom_role = unescape(
            F.substring(message, len(_ROLE) + 1, says_pos - len(_ROLE) - 1)
        )
        role = F.coalesce(
            *[F.when(matches, name) for matches, name, _ in cases], custom_role
        )
        body_pos = F.coalesce(
            *[F.when(matches, len(marker) + 1) for matches, _, marker in cases],
            says_pos + len(_SAYS),
        )
        texts = F.split(F.substr(message, body_pos), re.escape(_MORE))
        return let(
            role,
            lambda name: F.transform(
                texts, lambda text: _turn_struct(name, unescape(text))
            ),
        )

    messages = F.split(
        F.substr(formatted, F.lit(len(_BEGIN) + 1)),
        "|".join(map(re.escape, _CLOSING_MARKERS)),
    )
    return F.flatten(F.transform(F.array_remove(messages, ""), parse_message))


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def extract_loss_texts(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of each of the ``loss_spans``."""

    def extract_span(utf32: Column, span: Column) -> Column:
        # Include the marker's last character so that a leading U+FEFF is not stripped as a byte order mark.
        with_marker = F.substring(
            utf32, 4 * span["start"] - 3, 4 * (span["end"] - span["start"] + 1)
        )
        return unescape(F.substr(F.decode(with_marker, "UTF-32"), F.lit(2)))

    # UTF-32 is fixed-width, so a span can be located without scanning the text before it.
    return let(
        F.encode(formatted, "UTF-32"),
        lambda utf32: F.transform(spans, lambda span: extract_span(utf32, span)),
    )
