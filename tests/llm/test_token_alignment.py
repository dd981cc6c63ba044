"""Alignment of two tokenizers against a plain computation on whole texts."""

import hashlib
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlens.llm import token_alignment, tokens


def ranges(ids, contents):
    out, at = [], 0
    for number in ids:
        out.append((number, at, at + len(contents(number))))
        at = out[-1][2]
    return out


def plain(texts):
    """doc_id -> the eight values of the result."""
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    tokenizer.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=tokens.default_tokenizer(token_alignment.PIECE_TOKENIZER_FILE))
    of_pieces = token_alignment.piece_bytes(pieces)
    links, groups, sizes = {}, {}, {}
    for doc, text in texts.items():
        a = ranges(tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids,
                   lambda k: tokens.token_bytes(tokenizer.id_to_token(k)))
        b = ranges(pieces.encode(text or ""), of_pieces.__getitem__)
        if not text or b"".join(of_pieces[k] for k, _, _ in b) != (" " + text).encode():
            a = b = []
        sizes[doc] = len(a), len(b)
        links[doc], first = Counter(), 0
        for i, start, end in a:
            while first < len(b) and b[first][2] <= start:
                first += 1
            for j, other, other_end in b[first:]:
                if other >= end:
                    break
                links[doc][i, j] += 1
        cuts = sorted({end for _, _, end in a} & {end for _, _, end in b})
        by_cut = {cut: ([], []) for cut in cuts}
        for side, found in enumerate((a, b)):
            at = 0
            for number, _, end in found:
                while cuts[at] < end:
                    at += 1
                by_cut[cuts[at]][side].append(str(number))
        groups[doc] = [",".join(x) + "|" + ",".join(y) for x, y in by_cut.values()]
    held = Counter(pair for found in links.values() for pair in found)
    best = {}
    for (i, _), documents in held.items():
        best[i] = max(best.get(i, 0), documents)
    return {doc: (*sizes[doc], len(groups[doc]), sum(links[doc].values()),
                  sum(n for pair, n in links[doc].items() if held[pair] == best[pair[0]]),
                  sum(n * held[pair] for pair, n in links[doc].items()),
                  hashlib.sha256(";".join(groups[doc]).encode()).hexdigest() if groups[doc] else "")
            for doc in texts}


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT_PAIRS, 40, 0])
def test_alignment(spark, documents, corpus, no_documents, monkeypatch, frequent):
    """With few or no frequent pairs the others are joined; the result is the same."""
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    odd = {100: " a", 101: "a ", 102: "\n", 103: "a  \n  b\n\nc\n d", 104: "has ▁ within", 105: "x\x00y \xa0 b",
           106: "<s> </s> <unk> <0x0A>", 107: "ﬁ Å　é 🎉🎉 aaa aaaa", 108: "tabs\t\there \r\n end  x",
           109: "x" * 3000, 110: "don't we'll 12345 1,000.50 (a)(b)... ---"}
    texts = corpus | odd
    table = documents.select("doc_id", "text").union(spark.createDataFrame(list(odd.items()), "a long, b string"))
    rows = {r.doc_id: tuple(r)[1:] for r in token_alignment.token_alignment(table).collect()}
    assert rows == plain(texts)
    assert token_alignment.token_alignment(no_documents).count() == 0
