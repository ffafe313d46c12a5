"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two drawn places between its words into prefix, middle and suffix, and
written with a marker before each piece:

- ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
- ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
- ``plain``: the text as it is, for the share that isn't rearranged, and for texts that are
  empty or hold a marker

The draws come from a hash of the seed and the row's id, so that a rerun gives the same
texts.  Whole Arrow batches are cut at once: their units (a word with the white space before
it) become one flat array beside the numbers of their rows, and each piece is the units of
one role, put together again by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKER = "|".join([PREFIX, SUFFIX, MIDDLE])
#: A word with the white space before it, or the white space at the end; and a byte that no UTF-8 text has.
UNIT, MARK = rb"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+)", b"\xff"
#: Bytes of text worked on at once, unless one text is longer.
PIECE = 16 << 20
SCHEMA = "n long, form string, prefix_chars long, middle_chars long, output string"


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in stretches of rows with about ``PIECE`` bytes of text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + PIECE, "right")))
        yield batch.slice(at, end - at)
        at = end


def _rearranged(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The rows of ``SCHEMA`` for rows of text, two draws for the cuts and the chosen form."""
    texts = pc.fill_null(batch["text"], "").cast(pa.large_binary())
    marked = pc.replace_substring_regex(texts, UNIT, rb"\1" + MARK)
    units = pc.split_pattern(marked, MARK)  # ends with an empty unit
    n = pc.subtract(pc.list_value_length(units), 1).cast(pa.int64())
    cuts = [np.remainder(batch[c].to_numpy(), n.to_numpy() + 1) for c in ("cut_1", "cut_2")]
    flat, parents = pc.list_flatten(units), pc.list_parent_indices(units).to_numpy()
    starts = np.cumsum(n.to_numpy() + 1) - (n.to_numpy() + 1)
    ordinals = np.arange(len(flat)) - starts[parents]
    roles = (ordinals >= np.minimum(*cuts)[parents]).astype(np.int8) + (ordinals >= np.maximum(*cuts)[parents])

    def piece(role: int) -> pa.Array:
        chosen = roles == role
        ends = np.cumsum(np.bincount(parents[chosen], minlength=len(texts)))
        rows = pa.LargeListArray.from_arrays(pa.array(np.append(0, ends), pa.int64()), pc.filter(flat, pa.array(chosen)))
        return pc.binary_join(rows, pa.scalar(b"", pa.large_binary())).cast(pa.large_string())

    prefix, middle, suffix = map(piece, range(3))
    texts = texts.cast(pa.large_string())
    plain = pc.or_(pc.equal(n, 0), pc.match_substring_regex(texts, MARKER))
    form = pc.if_else(plain, "plain", batch["form"])

    def joined(*pieces: pa.Array | str) -> pa.Array:
        return pc.binary_join_element_wise(*[p if isinstance(p, pa.Array) else pa.scalar(p, pa.large_string()) for p in pieces],
                                           pa.scalar("", pa.large_string()))

    output = pc.case_when(pc.make_struct(pc.equal(form, "psm"), pc.equal(form, "spm")),
                          joined(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle),
                          joined(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle), texts)
    cut = pc.not_equal(form, "plain")
    chars = [pc.if_else(cut, pc.utf8_length(p).cast(pa.int64()), None) for p in (prefix, middle)]
    return pa.RecordBatch.from_arrays([n, form, *chars, output.cast(pa.string())],
                                      ["n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, row_id: Column, text: Column, share: int = 50, suffix_first: int = 80,
                   seed: int = 42) -> DataFrame:
    """Each document's id as ``id`` with its rearranged text.

    ``share`` is the percentage of texts to rearrange, and ``suffix_first`` that of these in the
    form ``spm``.  ``n`` is the number of units, ``output`` the text to train on; ``prefix_chars``
    and ``middle_chars``, the lengths of these pieces, are null for plain texts.  A null text counts as empty.  Rows with
    equal ids get equal draws; a row without an id is drawn as if its id were empty.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(row_id.cast("string"), F.lit(""))).cast("binary"), 256)
    numbers = [F.conv(F.substring(drawn, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    form = F.when(numbers[2] % 100 >= share, "plain").when(numbers[3] % 100 < suffix_first, "spm").otherwise("psm")
    rows = docs.select(row_id.alias("id"), text.alias("text"), numbers[0].alias("cut_1"), numbers[1].alias("cut_2"),
                       form.alias("form"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                made = _rearranged(part)
                yield pa.RecordBatch.from_arrays([part["id"], *made.columns], ["id", *made.schema.names])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {SCHEMA}")


def restored(output: Column, form: Column) -> Column:
    """The text that a rearranged one was made from."""
    pieces = F.split(output, MARKER, -1)
    return (F.when(form == "psm", F.concat(pieces[1], pieces[3], pieces[2]))
            .when(form == "spm", F.concat(pieces[2], pieces[3], pieces[1])).otherwise(output))
