"""Formatting conversations for training, with typed content parts.

A turn's content is a list of typed parts: text, image, audio or document.  A
visitor flattens them in order: text is escaped, each attachment becomes one
placeholder, its reference is recorded, and so is the number of tokens that
the placeholder stands for once a model expands it.

Every turn reads ``<|im_start|>role\\ntext<|im_end|>\\n``.  Control strings all
begin with ``<|``; where a text has that itself, a backslash is put between the
two characters (one more than are there already), so texts can't imitate the
template and are read back exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatework.llm.batches import batch_writer, in_chunks, rows_of

START, END = "<|im_start|>", "<|im_end|>\n"
PART_TYPE = ("array<struct<type:string,text:string,ref:string,width:int,height:int,"
             "seconds:double,pages:int>>")
# Tokens that an attachment expands to: an image by square patches, audio by
# time, a document by page.
PATCH_PIXELS, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 1_024


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


@dataclass
class Flattener:
    """Visits the parts of one turn and collects its flat form."""
    texts: list[str] = field(default_factory=list)
    pieces: list[str] = field(default_factory=list)
    refs: list[str] = field(default_factory=list)
    attachment_tokens: int = 0

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type']}", self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        # Adjoining texts are escaped as one: a control string could span them.
        self.texts.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        across, down = (max(1, math.ceil((part[side] or 0) / PATCH_PIXELS)) for side in ("width", "height"))
        self.attach("image", part, across * down)

    def visit_audio(self, part: dict) -> None:
        self.attach("audio", part, max(1, math.ceil((part["seconds"] or 0) * TOKENS_PER_SECOND)))

    def visit_document(self, part: dict) -> None:
        self.attach("document", part, max(1, part["pages"] or 0) * TOKENS_PER_PAGE)

    def attach(self, kind: str, part: dict, tokens: int) -> None:
        self.close_text()
        self.pieces.append(f"<|{kind}|>")
        self.refs.append(part["ref"] or "")
        self.attachment_tokens += tokens

    def close_text(self) -> str:
        self.pieces.append(escape("".join(self.texts)))
        self.texts.clear()
        return "".join(self.pieces)


def format_turn(role: str | None, parts: Iterable[dict] | None) -> tuple:
    """(formatted, loss_start, loss_end, refs, attachment_tokens) of one turn.

    The loss covers an assistant's content and nothing else.
    """
    flat = Flattener()
    for part in parts or ():
        flat.visit(part)
    head, content = f"{START}{_escape_role(role or '')}\n", flat.close_text()
    end = len(head) + (len(content) if role == "assistant" else 0)
    return head + content + END, len(head), end, flat.refs, flat.attachment_tokens


def read_turn(formatted: str) -> tuple[str, str]:
    """(role, content) of a formatted turn; placeholders stay in the content."""
    role, content = formatted.removeprefix(START).removesuffix(END).split("\n", 1)
    return _unescape_role(role), unescape(content)


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text",
                         parts_col: str | None = None) -> DataFrame:
    """One row per turn, each conversation's rows together and in order.

    Columns: the id and turn, ``formatted``, ``loss_start`` and ``loss_end`` (the
    characters of ``formatted`` that are learned), ``attachments`` (references in
    placeholder order) and ``attachment_tokens``.  A conversation's text is its
    turns' one after another; turns go through one at a time, so a long
    conversation needs no more memory than a short one.

    Content comes from ``parts_col`` (of ``PART_TYPE``) or else is the text.  NULL
    roles and texts are empty; turns with the same number, repeated rows too,
    are all kept, ordered by role and text; NULL turn numbers come first.
    """
    fields = {name: F.lit(None) for name in ("ref", "width", "height", "seconds", "pages")}
    text_part = F.array(F.struct(F.lit("text").alias("type"), F.col(text_col).alias("text"),
                                 *[value.alias(name) for name, value in fields.items()]))
    parts = (F.col(parts_col) if parts_col else text_part).cast(PART_TYPE)
    types = [turns.schema[c].dataType.simpleString() for c in (id_col, turn_col)]
    ddl = (f"`{id_col}` {types[0]}, `{turn_col}` {types[1]}, formatted string, loss_start int, "
           "loss_end int, attachments array<string>, attachment_tokens long")
    write = batch_writer(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_chunks(((conv, turn, *format_turn(role, content))
                          for conv, turn, role, content in rows_of(batches)), write)
    columns = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
                           F.col(role_col).alias("role"), parts.alias("parts"))
    return (columns.repartition("id").sortWithinPartitions("id", "turn", "role", F.to_json("parts"))
            .mapInArrow(run, ddl))
