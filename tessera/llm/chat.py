"""Chat records of many layouts as training text with a loss mask.

Records come as JSON, each source with fields of its own: lists of messages, prompts with a
response, questions with a system prompt. The names of a record's nested fields, without their
values and types, are hashed to a fingerprint. Every layout is declared by an example, whose
fingerprint selects its mapping to turns of role and text.

Turns are written between control strings. Control strings inside a text get a backslash after
their first character, one more than they had, so that a text can neither end its turn nor lose
a character. All of it is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>"
_BETWEEN = r"<\|start_header_id\|>|<\|end_header_id\|>\n\n|<\|eot_id\|>"
#: What follows the first character of the control strings of common templates: <s>, </s>, <|any_name|>, [INST], [/INST].
_ANGLE, _SQUARE = r"\\*(?:/?s|\|\w+\|)>", r"\\*/?INST\]"
_SCALAR = r"\b(?:STRING|VOID|BIGINT|BOOLEAN|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))(?=[,>]|$)"


@dataclass(frozen=True)
class Layout:
    """Where a record's turns are: a list of items with a role and a text, or one field for each turn.

    ``example`` is a JSON record with the layout's fields. ``roles`` renames roles of the items;
    ``turns`` gives (field, role) in order.
    """
    name: str
    example: str
    items: str | None = None
    role: str = "role"
    text: str = "content"
    roles: dict[str, str] = field(default_factory=dict)
    turns: Sequence[tuple[str, str]] = ()

    def read(self, record: Column) -> Column:
        """The record's turns: array<struct<role, text>>."""
        if self.items is None:
            return F.array(*[_turn(F.lit(role), F.try_variant_get(record, f"$.{name}", "string")) for name, role in self.turns])
        found = F.try_variant_get(record, f"$.{self.items}", f"array<struct<`{self.role}`: string, `{self.text}`: string>>")

        def rename(role: Column) -> Column:
            out = role
            for old, new in self.roles.items():
                out = F.when(role == old, new).otherwise(out)
            return out
        return F.transform(found, lambda x: _turn(rename(x[self.role]), x[self.text]))


LAYOUTS = (
    Layout("messages", '{"messages": [{"role": "", "content": ""}]}', "messages"),
    Layout("conversations", '{"conversations": [{"from": "", "value": ""}]}', "conversations", "from", "value",
           {"human": "user", "gpt": "assistant"}),
    Layout("prompt", '{"prompt": "", "response": ""}', turns=(("prompt", "user"), ("response", "assistant"))),
    Layout("question", '{"system_prompt": "", "question": "", "response": ""}',
           turns=(("system_prompt", "system"), ("question", "user"), ("response", "assistant"))),
)


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def field_paths(record: Column) -> Column:
    """Names and nesting of a parsed record's fields, in the order of the names."""
    return F.regexp_replace(F.schema_of_variant(record), _SCALAR, "-")


def escape(text: Column) -> Column:
    """The text without control strings; ``unescape`` gives it back."""
    return F.regexp_replace(text, rf"<(?={_ANGLE})|\[(?={_SQUARE})", r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(?<=<)\\(?={_ANGLE})|(?<=\[)\\(?={_SQUARE})", "")


def read_turns(formatted: Column) -> Column:
    """Turns of a formatted text, as they were: array<struct<role, text>>."""
    # splitting leaves an empty part, a role and a text for every turn, and an empty part at the end
    def turns(parts: Column) -> Column:
        firsts = F.filter(F.sequence(F.lit(0), F.size(parts)), lambda i: (i % 3 == 0) & (i + 2 < F.size(parts)))
        return F.transform(firsts, lambda i: F.struct(unescape(parts[i + 1]).alias("role"), unescape(parts[i + 2]).alias("text")))
    return F.transform(F.array(F.split(formatted, _BETWEEN)), turns)[0]


def format_chats(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS, trained: Sequence[str] = ("assistant",)) -> DataFrame:
    """Training text of every chat record: conv_id, layout, fields, segments.

    ``records`` has conv_id and record (JSON text). ``segments`` holds (text, loss) in order; the texts
    joined are the training text, and loss marks the turns of the ``trained`` roles without the control
    strings around them. ``fields`` names the record's fields. Where no layout has them, or the record
    is null, too long for a variant or not JSON, layout and segments are null: the row stays, so that a layout can be added.

    A null or missing role or text counts as empty, and an empty list of turns gives no segments.
    Every row gives one, repeated rows and null ids included; other columns are ignored.
    """
    parsed = records.select("conv_id", F.try_parse_json("record").alias("record"))
    known = parsed.select("conv_id", "record", field_paths(F.col("record")).alias("fields")).select(
        "*", F.xxhash64("fields").alias("fingerprint"))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role: string, text: string>>")
    for x in layouts:
        examples = [x.example] + ([f'{{"{x.items}": []}}'] if x.items else [])
        same = F.col("fingerprint").isin(*[F.xxhash64(field_paths(F.parse_json(F.lit(e)))) for e in examples])
        name, turns = F.when(same, x.name).otherwise(name), F.when(same, x.read(F.col("record"))).otherwise(turns)

    def write(t: Column) -> Column:
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(part(F.concat(F.lit(START), escape(t["role"]), F.lit(MIDDLE)), F.lit(False)),
                       part(escape(t["text"]), t["role"].isin(*trained)), part(F.lit(END), F.lit(False)))

    return (known.select("conv_id", name.alias("layout"), "fields", turns.alias("turns"))
            .select("conv_id", "layout", "fields", F.flatten(F.transform("turns", write)).alias("segments")))
