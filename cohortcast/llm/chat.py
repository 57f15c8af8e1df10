"""Turn chat records of many layouts into one training format, and back.

Data sets store conversations differently: one row per message, a list of
messages, a prompt with its answer, an instruction with an input. A record's
layout shows in its *fingerprint*, a hash of its nested field paths. A table
of layouts says for each fingerprint where the turns are. All turns then get
the same marks, and whatever looks like a mark inside a text is escaped, so
that the format can be read back exactly.

    ### role
    text</turn>
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"
MESSAGE_START, MESSAGE_END = "### ", "</turn>\n"
# What stands for the marks inside a text. The backslash comes first and is undone last.
ESCAPES = [("\\", "\\0"), ("</turn>", "\\1"), ("### ", "\\2")]
LINE_BREAK_IN_ROLE = ("\n", "\\3")


@dataclass(frozen=True)
class Layout:
    """Where the turns of one kind of record are.

    paths: the record's field paths, [] for the items of a list.
    turns: SQL that makes an array of (role, text) from the record, the variant `record`.
    """

    paths: tuple[str, ...]
    turns: str


def _field(name: str) -> str:
    return f"variant_get(record, '$.{name}', 'string')"


def _messages(name: str, role: str, text: str) -> Layout:
    items = f"variant_get(record, '$.{name}', 'array<struct<{role}: string, {text}: string>>')"
    return Layout((name, f"{name}[]", f"{name}[].{role}", f"{name}[].{text}"),
                  f"transform({items}, m -> struct(m.{role} as role, m.{text} as text))")


def _exchange(question: str, answer: str) -> Layout:
    return Layout((question, answer), f"array(struct('user' as role, {_field(question)} as text), "
                                      f"struct('assistant' as role, {_field(answer)} as text))")


LAYOUTS = (
    Layout(("role", "text"), f"array(struct({_field('role')} as role, {_field('text')} as text))"),
    Layout(("role", "content"), f"array(struct({_field('role')} as role, {_field('content')} as text))"),
    _messages("messages", "role", "content"),
    _messages("conversations", "from", "value"),
    _exchange("prompt", "response"),
    _exchange("prompt", "completion"),
    _exchange("question", "answer"),
    _exchange("instruction", "output"),
    Layout(("instruction", "input", "output"),
           f"array(struct('user' as role, concat_ws('\\n\\n', {_field('instruction')}, nullif({_field('input')}, '')) as text), "
           f"struct('assistant' as role, {_field('output')} as text))"),
)
# Names that data sets give to the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(record: Column) -> Column:
    """A hash of the field paths of a variant, whatever their order, types and list lengths."""
    # The schema reads like OBJECT<a: ARRAY<OBJECT<b: STRING>>, c: BIGINT>: keep names and nesting.
    shape = F.regexp_replace(F.schema_of_variant(record), r": [A-Z]+(\([0-9, ]*\))?(?=[,>])", "")
    return F.xxhash64(shape)


def _shape(paths: tuple[str, ...]) -> str:
    """The shape of a record with these paths, as `fingerprint` hashes it."""
    def inside(prefix: str) -> str:
        names = sorted(p[len(prefix):] for p in paths if p.startswith(prefix) and not set(p[len(prefix):]) & set(".["))
        return "OBJECT<" + ", ".join(
            f"{n}: ARRAY<{inside(f'{prefix}{n}[].')}>" if f"{prefix}{n}[]" in paths else n for n in names) + ">"
    return inside("")


def canonical_turns(records: DataFrame, column: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add `turns`, an array of (role, text), to records given as JSON text in `column`.

    The fingerprint selects the layout. Missing roles and texts become empty
    text. turns is null where the text isn't JSON or no layout fits; such
    rows stay, for the caller to count.
    """
    parsed = (records.withColumn("record", F.try_parse_json(column)).withColumn("_print", fingerprint(F.col("record"))))
    turns = F.lit(None).cast(TURNS)
    for layout in layouts:
        turns = F.when(F.col("_print") == F.xxhash64(F.lit(_shape(layout.paths))), F.expr(layout.turns).cast(TURNS)).otherwise(turns)
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    clean = F.transform(turns, lambda t: F.struct(F.coalesce(names[t["role"]], t["role"], F.lit("")).alias("role"),
                                                  F.coalesce(t["text"], F.lit("")).alias("text")))
    return parsed.withColumn("turns", clean).drop("record", "_print")


def _escape(text: Column, escapes: list[tuple[str, str]]) -> Column:
    for plain, escaped in escapes:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def _unescape(text: Column, escapes: list[tuple[str, str]]) -> Column:
    for plain, escaped in reversed(escapes):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def format_turns(turns: Column) -> Column:
    """Write turns as one text: a struct of `formatted` and `loss`.

    loss has the start and end, in characters, of each assistant text: what a
    model is trained on.
    """
    marked = F.transform(turns, lambda t: F.struct(
        F.concat(F.lit(MESSAGE_START), _escape(t["role"], [*ESCAPES, LINE_BREAK_IN_ROLE]), F.lit("\n")).alias("head"),
        _escape(t["text"], ESCAPES).alias("body"), (t["role"] == "assistant").alias("trained")))
    spans = F.aggregate(
        marked, F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<start: int, end: int>>").alias("loss")),
        lambda done, t: F.struct(
            (done["length"] + F.length(t["head"]) + F.length(t["body"]) + len(MESSAGE_END)).alias("length"),
            F.when(t["trained"], F.concat(done["loss"], F.array(F.struct(
                (done["length"] + F.length(t["head"])).alias("start"),
                (done["length"] + F.length(t["head"]) + F.length(t["body"])).alias("end")))))
            .otherwise(done["loss"]).alias("loss")), lambda done: done["loss"])
    text = F.array_join(F.transform(marked, lambda t: F.concat(t["head"], t["body"], F.lit(MESSAGE_END))), "")
    return F.struct(text.alias("formatted"), spans.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text."""
    messages = F.filter(F.split(formatted, MESSAGE_END), lambda m: m != "")

    def turn(message: Column) -> Column:
        head = F.substring_index(message, "\n", 1)
        return F.struct(
            _unescape(F.substr(head, F.lit(len(MESSAGE_START) + 1)), [*ESCAPES, LINE_BREAK_IN_ROLE]).alias("role"),
            _unescape(F.substr(message, F.length(head) + 2), ESCAPES).alias("text"))

    return F.transform(messages, turn)


def read_trained_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, one assistant text after another."""
    return F.array_join(F.transform(loss, lambda s: _unescape(
        F.substr(formatted, s["start"] + 1, s["end"] - s["start"]), ESCAPES)), "")


def format_conversations(messages: DataFrame) -> DataFrame:
    """One formatted text per conversation.

    messages: (conv_id long, turn long, record_text string), a JSON record of any known
    layout with one or more turns. Records follow each other by turn, those
    without one first, and ties by content; repeated rows are repeated turns.
    Records of unknown layout add no turns and are counted in n_unknown.

    Returns conv_id, formatted, loss and n_unknown.
    """
    turns = canonical_turns(messages.select("conv_id", "turn", "record_text"), "record_text")
    return (turns.groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct("turn", "turns"))).alias("parts"),
                 F.count_if(F.col("turns").isNull()).alias("n_unknown"))
            .withColumn("all", F.flatten(F.filter("parts.turns", lambda t: t.isNotNull())))
            .select("conv_id", F.inline(F.array(format_turns(F.col("all")))), "n_unknown"))


def conversation_report(conversations: DataFrame) -> DataFrame:
    """Format conversations given as rows (conv_id, turn, role, text), and read them back.

    Returns conv_id, n_turns, turns_sha256, loss_chars, loss_sha256 and
    formatted_chars, all taken from the formatted text. A null role or text is empty.
    """
    records = conversations.select("conv_id", "turn", F.to_json(F.struct(
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))).alias("record_text"))
    read = (format_conversations(records)
            .withColumn("turns", read_turns(F.col("formatted")))
            .withColumn("trained", read_trained_text(F.col("formatted"), F.col("loss"))))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
