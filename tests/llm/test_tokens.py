"""Stored and packed token ids equal a plain encoding of whole texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gridspark.llm.encoding import BytePieceEncoder, bare_pieces, piece_encoder, spaced_pieces
from gridspark.llm.packing import TIERS, pack_documents
from gridspark.llm.token_store import BREAK, TokenShard, compress, expand, expansion_lengths, read_token_shards, write_token_shards
from tests.llm.conftest import tokenizer_path


def plain_ids(name: str, text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pieces_encode_like_whole_texts():
    rng = random.Random(1)
    symbols = ["a", "Word", "'s", "don't", " ", "  ", "\n", "\t", "\r\n", "\xa0", chr(0x2003), chr(0x1C), chr(0x301), "é", "Σ",
               "12", ",", ".", "!?", "漢", "<|endoftext|>", "_", "\x00"]
    for name, pieces in (("byte_bpe_50k.json", spaced_pieces), ("word_bpe_49k.json", bare_pieces)):
        encoder = piece_encoder(tokenizer_path(name), pieces)
        for _ in range(400):
            text = "".join(rng.choice(symbols) for _ in range(rng.randrange(12)))
            assert np.frombuffer(encoder.text_ids(text), "<u4").tolist() == plain_ids(name, text), repr(text)


def test_new_plain_words_skip_the_whole_tokenizer(monkeypatch):
    """Each new word costs its merges only; one with an apostrophe or other letters still takes the full way."""
    encoder, asked = BytePieceEncoder(tokenizer_path("byte_bpe_50k.json"), spaced_pieces), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda piece, **options: asked.append(piece) or encode(piece, **options))
    text = "Veloram, ñuestra (grüne) Zahl 2048.75!\nPlain words; don't 漢字"
    assert np.frombuffer(encoder.text_ids(text), "<u4").tolist() == plain_ids("byte_bpe_50k.json", text)
    assert asked == ["\n", " don't", " 漢字"]


def test_a_full_cache_forgets_joined_pieces_first(monkeypatch):
    monkeypatch.setattr(BytePieceEncoder, "most", 10)
    encoder = BytePieceEncoder(tokenizer_path("byte_bpe_50k.json"), spaced_pieces)
    for text in ("one two, three. four; five", "six, seven. eight nine ten", "one two, three. eleven: twelve"):
        assert np.frombuffer(encoder.text_ids(text), "<u4").tolist() == plain_ids("byte_bpe_50k.json", text)
        assert len(encoder) <= 10


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(st.integers(0, 5), max_size=60), max_size=6))
def test_grammar_round_trip(texts):
    sequence = np.array([x for text in texts for x in [*text * 9, BREAK]], np.uint32)
    short, rules, firsts = compress(sequence)
    assert expand(short, rules, firsts).tolist() == sequence.tolist()
    lengths = expansion_lengths(rules, firsts)
    for i, length in enumerate(lengths):
        assert len(expand(np.array([firsts[0] + i], np.uint32), rules, firsts)) == length


def test_one_document_decodes_alone():
    texts = [np.arange(i, i + 40, dtype=np.uint32).tobytes() * 5 for i in range(30)]
    shard = TokenShard.build(list(range(30)), texts)
    assert len(shard.sequence) < 200 * 30
    assert shard.documents(17, 18, 0).tobytes() == texts[17] + np.uint32(0).tobytes()


def test_stored_tokens_read_back(documents, odd_texts, no_documents):
    path = tokenizer_path("byte_bpe_50k.json")
    rows = sorted(read_token_shards(write_token_shards(documents, path)).collect(), key=lambda r: r["start"])
    expected = sorted(odd_texts, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    assert [r["doc_id"] for r in rows] == [r[0] for r in expected]
    start = 0
    for row, (_, text) in zip(rows, expected):
        ids = plain_ids("byte_bpe_50k.json", text) + [0]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)
    assert read_token_shards(write_token_shards(no_documents, path)).count() == 0


def test_packing_places_every_id_once(documents, odd_texts, no_documents):
    path = tokenizer_path("word_bpe_49k.json")
    pieces = pack_documents(documents, path).collect()
    texts = defaultdict(list)
    for piece in sorted(pieces, key=lambda p: p["start"]):
        texts[piece["doc_id"], piece["doc_tokens"]].append(piece)
    wanted, found = Counter(), Counter()
    for doc_id, text in odd_texts:
        ids = plain_ids("word_bpe_49k.json", text) + [1]
        for i, token in enumerate(ids):
            wanted[doc_id, i, token] += 1
    for piece in pieces:
        for i, token in enumerate(np.frombuffer(piece["ids"], "<u4").tolist()):
            found[piece["doc_id"], piece["start"] + i, token] += 1
    assert found == wanted

    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append(piece)
    padded, steps = 0, Counter()
    for members in sequences.values():
        members.sort(key=lambda p: p["offset"])
        filled = 0
        for piece in members:
            assert piece["offset"] == filled and piece["length"] == len(piece["ids"]) // 4
            filled += piece["length"]
        assert filled <= members[0]["context"] <= TIERS[0]
        padded += filled < members[0]["context"]
        steps[members[0]["step_group"]] += members[0]["context"]
    assert padded <= documents.rdd.getNumPartitions()
    assert max(steps.values()) <= 32_768
    assert pack_documents(no_documents, path).count() == 0
