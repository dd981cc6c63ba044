"""Packing in stored order."""

import struct
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from orderlens.llm import ordered_packing, spans, tokens


def cost(length, capacity):
    power_of_two = length & (length - 1) == 0
    free = power_of_two and length >= ordered_packing.SHORTEST_UNPADDED
    return ordered_packing.SEQUENCE + (0 if free else capacity - length)


def test_cuts_cost_no_more_than_any_others():
    random = np.random.default_rng(7)
    for capacity in (128, 300):
        for _ in range(60):
            places = np.concatenate([[0], np.cumsum(random.integers(1, capacity // 3, 40))])
            costs = random.choice([0, 16, 64], len(places))
            least = [0]
            for j in range(1, len(places)):
                least.append(costs[j] + min(least[i] + cost(int(places[j] - places[i]), capacity)
                                            for i in range(j) if places[j] - places[i] <= capacity))
            cuts = ordered_packing.best_cuts(places, costs, capacity)
            price = dict(zip(places.tolist(), costs.tolist()))
            assert cuts[0] == 0 and cuts[-1] == places[-1]
            assert sum(price[b] + cost(b - a, capacity) for a, b in zip(cuts.tolist(), cuts[1:].tolist())) == least[-1]


def test_every_token_lies_in_one_piece_in_order(documents, corpus, no_documents):
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer(tokens.WORD_TOKENIZER_FILE))
    rows = ordered_packing.pack_in_order(documents).toPandas().sort_values(["doc_id", "start"])
    assert set(rows.doc_id) == set(corpus)
    for doc, pieces in rows.groupby("doc_id"):
        ids = tokenizer.encode(corpus[doc] or "", add_special_tokens=False).ids + [tokens.END_ID]
        assert set(pieces.doc_tokens) == {len(ids)} == {pieces.length.sum()}
        for piece in pieces.itertuples():
            part = ids[piece.start:piece.start + piece.length]
            assert zlib.crc32(struct.pack(f"<{len(part)}I", *part)) == piece.ids_crc32
        assert pieces.start.tolist() == (pieces.length.cumsum() - pieces.length).tolist()
        assert pieces.sequence_id.is_monotonic_increasing
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 4096
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
    assert ordered_packing.pack_in_order(no_documents).count() == 0


def test_words_are_encoded_as_the_library_encodes_whole_texts():
    texts = ["Ä ΑΣ ΑΣ. <|endoftext|>x a<|startoftext|> don't é b 3.14 中文。 İ ﬁ'S", "", None, "it'll'",
             "a  <|endoftext|>  b", "<|endoftext|><|endoftext|>\n\n the", "<|endoftext|", " é<|endoftext|>é \n A"]
    for name, kind in ((tokens.TOKENIZER_FILE, tokens.Encoder), (tokens.WORD_TOKENIZER_FILE, tokens.WordEncoder)):
        path = tokens.default_tokenizer(name)
        (run,) = spans.runs(pa.array(texts))
        ids, bounds = tokens.encoder(path, kind).encode(run)
        for text, first, last in zip(texts, bounds, bounds[1:]):
            plain = Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids
            assert ids[first:last].tolist() == plain
