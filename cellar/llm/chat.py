"""Format conversations with a compiled template, with spans of the text a model learns to produce."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.template import compile_template

#: Marks every turn.  Texts are escaped, so none of them can hold a mark.
TEMPLATE = ("{% for turn in turns %}<|{{ turn.role | escape }}|>"
            "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}{% else %}{{ turn.text | escape }}{% endif %}"
            "<|end|>\n{% endfor %}")
_ESCAPES = {"&": "&a", "<": "&l", ">": "&g", "[": "&b"}
_ORIGINALS = {v: k for k, v in _ESCAPES.items()}
_TURN = re.compile(r"<\|([^<>]*)\|>([^<]*)<\|end\|>\n")
#: A longer conversation continues in further rows.
PART_CHARS = 1 << 20
FORMATTED = "conv_id bigint, part int, text string, learned array<struct<start:int,stop:int>>"


def escape(text: str | None) -> str:
    """Replace the characters of which control strings such as ``<|end|>``, ``</s>`` and ``[INST]`` are made."""
    return re.sub("[&<>[]", lambda m: _ESCAPES[m[0]], text or "")


def unescape(text: str) -> str:
    return re.sub("&[algb]", lambda m: _ORIGINALS[m[0]], text)


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator:
    return (row for batch in batches for row in batch.itertuples(index=False))


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render ``turns(conv_id, turn, role, text)``: ``conv_id, part, text, learned``.

    ``learned`` lists the spans, in code points of ``text``, that the template marks as generation.  Turns go in order of ``turn``, then role and text; null
    turns come first, and null roles and texts are empty.  Repeated rows stay.  Turns pass one at a time, so a long conversation needs no more memory than a short one.
    """

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        render = compile_template(template, {"escape": escape})
        for conversation, rows in groupby(_rows(batches), key=lambda r: r.conv_id):
            part, texts, spans, size = 0, [], [], 0
            for text, learned in render({"turns": ({"role": r.role, "text": r.text} for r in rows)}):
                if size and size + len(text) > PART_CHARS:
                    yield pd.DataFrame({"conv_id": [conversation], "part": part, "text": "".join(texts), "learned": [spans]})
                    part, texts, spans, size = part + 1, [], [], 0
                if learned and text:
                    spans.append({"start": size, "stop": size + len(text)})
                texts.append(text)
                size += len(text)
            yield pd.DataFrame({"conv_id": [conversation], "part": part, "text": "".join(texts), "learned": [spans]})

    ready = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return ready.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInPandas(formatted, FORMATTED)


def read_turns(parts: Iterator[str]) -> Iterator[tuple[str, str]]:
    """Roles and texts of a conversation formatted with TEMPLATE, from its parts in order."""
    rest = ""
    for part in parts:
        rest, at = rest + part, 0
        while found := _TURN.match(rest, at):
            yield unescape(found[1]), unescape(found[2])
            at = found.end()
        rest = rest[at:]
    if rest:
        raise ValueError("the formatted text ends within a turn")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest them: one row per conversation, whose parts pass one at a time.

    ``turns_sha256`` covers the role and text of each turn, each with a line break behind it; ``loss_sha256`` covers the text that a model learns to produce,
    unescaped, with nothing between the spans.  Columns: ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    """

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for conversation, parts in groupby(_rows(batches), key=lambda r: r.conv_id):
            all_turns, loss, counts = hashlib.sha256(), hashlib.sha256(), {"turns": 0, "loss": 0, "chars": 0}

            def texts() -> Iterator[str]:
                for part in parts:
                    counts["chars"] += len(part.text)
                    for span in part.learned:
                        learned = unescape(part.text[span["start"]:span["stop"]])
                        counts["loss"] += len(learned)
                        loss.update(learned.encode("utf-8", "surrogatepass"))
                    yield part.text

            for role, text in read_turns(texts()):
                counts["turns"] += 1
                all_turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
            yield pd.DataFrame({"conv_id": [conversation], "n_turns": counts["turns"], "turns_sha256": all_turns.hexdigest(),
                                "loss_chars": counts["loss"], "loss_sha256": loss.hexdigest(), "formatted_chars": counts["chars"]})

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInPandas(
        digests, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
