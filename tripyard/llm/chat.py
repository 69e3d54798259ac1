r"""Format conversations as training text, and read them back.

A turn is written as

    <|im_start|>role
    content<|im_end|>

Contents are typed parts. A visitor flattens them in order: text stays text,
and each image, audio clip or document leaves a placeholder such as <|image|>,
a reference to the attachment and the number of tokens that it takes there.

Control strings inside texts cannot close a turn: wherever a text holds < and
|, with nothing or only backslashes between them, one backslash is added
(<|im_end|> becomes <\|im_end|>). Reading takes it out again. Turns are
formatted one by one, so conversations of any length are spread over all tasks.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
PLACEHOLDER = re.compile(r"<\|(?:image|audio|document|attachment)\|>")
_CONTROL, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_ROLE_MARKS = {"\\": "\\\\", "\n": "\\n"}

#: A content part: its kind, the text of a text part, or where an attachment is and how large.
PART = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
FORMATTED = ("conv_id bigint, turn bigint, formatted string, loss_start bigint, loss_chars bigint, "
             "attachments array<struct<kind: string, ref: string, place: bigint, tokens: bigint>>, attachment_tokens bigint")


@dataclass(frozen=True)
class TokenRates:
    """Tokens that a model spends on attachments; an unknown size counts as one token."""

    patch: int = 28  # pixels of an image patch's side, one token each
    per_second: float = 25.0
    per_page: int = 256


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    """A role as one line."""
    return escape(re.sub(r"[\\\n]", lambda mark: _ROLE_MARKS[mark[0]], role))


def unescape_role(role: str) -> str:
    return re.sub(r"\\([\\n])", lambda mark: "\n" if mark[1] == "n" else "\\", unescape(role))


@dataclass
class PartVisitor:
    """Flattens the parts of one turn, in order."""

    rates: TokenRates
    content: str = ""
    pending: str = ""  # texts side by side are escaped as one, so that none completes a control string of another
    attachments: list[tuple[str, str | None, int, int]] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind'] or 'text'}", self.visit_other)(part)

    def visit_text(self, part: dict) -> None:
        self.pending += part["text"] or ""

    def visit_image(self, part: dict) -> None:
        sides = [math.ceil((part[side] or 0) / self.rates.patch) for side in ("width", "height")]
        self.attach("image", part, sides[0] * sides[1])

    def visit_audio(self, part: dict) -> None:
        seconds = part["seconds"] or 0.0
        self.attach("audio", part, math.ceil(seconds * self.rates.per_second) if math.isfinite(seconds) else 1)

    def visit_document(self, part: dict) -> None:
        self.attach("document", part, (part["pages"] or 0) * self.rates.per_page)

    def visit_other(self, part: dict) -> None:
        self.attach("attachment", part, 1)

    def attach(self, kind: str, part: dict, tokens: int) -> None:
        self.flush()
        self.attachments.append((kind, part["ref"], len(self.content), max(tokens, 1)))
        self.content += f"<|{kind}|>"

    def flush(self) -> None:
        self.content += escape(self.pending)
        self.pending = ""


def format_turns(turns: DataFrame, rates: TokenRates = TokenRates(), learned_role: str = "assistant") -> DataFrame:
    """Every turn as training text: conv_id, turn, formatted, loss_start, loss_chars, attachments, attachment_tokens.

    turns has conv_id, turn and role, and either text or parts, an array of
    PART; other columns are ignored. Null roles, texts, parts and kinds count
    as empty roles, empty texts and text parts; a kind without a rule of its own
    leaves <|attachment|>. A conversation is its formatted turns in order of
    turn, one after the other. The content of turns by `learned_role` is under
    the loss mask: loss_chars code points of formatted from loss_start. place
    is where an attachment's placeholder begins in formatted, in code points,
    and tokens how many it stands for.
    """
    whole = F.struct(F.lit("text").alias("kind"), F.col("text") if "text" in turns.columns else F.lit(None).alias("text"),
                     *[F.lit(None).alias(name) for name in ("ref", "width", "height", "seconds", "pages")])
    parts = F.col("parts").cast(f"array<{PART}>") if "parts" in turns.columns else F.array(whole.cast(PART))
    kind = T.StructType.fromDDL(FORMATTED)

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(kind)
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                visitor = PartVisitor(rates)
                for part in row["parts"] or ():
                    if part is not None:
                        visitor.visit(part)
                visitor.flush()
                head = f"{START}{escape_role(row['role'] or '')}\n"
                learned = row["role"] == learned_role
                rows.append({
                    "conv_id": row["conv_id"], "turn": row["turn"], "formatted": f"{head}{visitor.content}{END}\n",
                    "loss_start": len(head), "loss_chars": len(visitor.content) if learned else 0,
                    "attachments": [{"kind": k, "ref": ref, "place": len(head) + place, "tokens": tokens}
                                    for k, ref, place, tokens in visitor.attachments],
                    "attachment_tokens": sum(a[3] for a in visitor.attachments)})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                        F.col("role").cast("string").alias("role"), parts.alias("parts")).mapInArrow(formatted, kind)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and content of one formatted turn; placeholders stay in the content."""
    if not formatted.startswith(START) or not formatted.endswith(END + "\n"):
        raise ValueError("not a formatted turn")
    role, content = formatted[len(START):-len(END) - 1].split("\n", 1)
    return unescape_role(role), unescape(content)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted turns hold, read back from them, per conversation.

    conv_id; n_turns; turns_sha256 over role, line break, text and line break
    of each turn; loss_chars and loss_sha256 over all text under the loss mask,
    one after the other; formatted_chars. Turns are taken in order of turn, a
    null first; repeated turns all count, in order of their text. Rows without a
    conv_id form one conversation. Turns stream through a task in order, so a
    conversation of any length needs no more memory than a batch.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, done = None, []

        def close() -> None:
            conv_id, turns, all_text, chars, learned, total = state
            done.append((conv_id, turns, all_text.hexdigest(), chars, learned.hexdigest(), total))

        for batch in batches:
            for conv_id, text, start, size in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "formatted", "loss_start", "loss_chars"))):
                if state is None or state[0] != conv_id:
                    if state:
                        close()
                    state = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, content = read_turn(text)
                learned = unescape(text[start:start + size])
                state[1] += 1
                state[2].update(f"{role}\n{content}\n".encode("utf-8", "surrogatepass"))
                state[3] += len(learned)
                state[4].update(learned.encode("utf-8", "surrogatepass"))
                state[5] += len(text)
            yield pa.RecordBatch.from_pylist([dict(zip(columns, row)) for row in done], schema=schema)
            done = []
        if state:
            close()
            yield pa.RecordBatch.from_pylist([dict(zip(columns, row)) for row in done], schema=schema)

    schema = pa.schema([(c, pa.string() if c.endswith("sha256") else pa.int64()) for c in columns])
    ordered = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_chars").repartition(
        "conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(digests, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                       "loss_sha256 string, formatted_chars bigint")
