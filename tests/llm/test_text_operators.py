"""The text operators against brute force, the tokenizer libraries, round trips and held-out accuracy.

All texts, chats, pages and addresses here are made up for the tests.
"""

import os
import random
import string
import re

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from corpus_pipeline import known_language
from tarmac.llm.decontamination import Passages, find_passages
from tarmac.llm.embeddings import link_embeddings
from tarmac.llm.language_id import fit_languages, predict_languages
from tarmac.llm.language_model import CLASSES, score_texts, train_vectors
from tarmac.llm.ngram_join import group_documents
from tarmac.llm.pieces import decode_pieces, encode_pieces, read_model
from tarmac.llm.preferences import collect_turns, format_preferences
from tarmac.llm.token_counts import count_tokens
from tarmac.llm.url_rules import GlobMasks, UrlRule, judge_urls
from tarmac.llm.warc import derive_records, serialize_records

DOCS = "doc_id long, text string, score string"  # `score` clashes with names that operators add
ODD = [None, "", " ", "\n\t", "a", "It's  we'll 'rx\n\n x ", "é漢字 𝒳 ½", "<|endoftext|>b", "12 34!!", "x" * 5000, "a b c d " * 400]


def words(seed, count, stems):
    pick = random.Random(seed)
    return " ".join(pick.choice(stems) + pick.choice(stems) for _ in range(count))


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)


def test_preferences_split_at_the_first_different_turn(spark):
    turn = "array<struct<role:string,text:string>>"
    u, a, b = ("user", "hi"), ("assistant", "yes"), ("assistant", None)
    rows = [(1, [u, a], [u, b]), (2, [u], [u, a]), (3, None, [u]), (4, [u, a], [u, a]), (5, None, None), (6, [b, a], [b, u])]
    pairs = spark.createDataFrame(rows, f"id int, chosen {turn}, rejected {turn}")
    got = {r.id: r for r in format_preferences(pairs).collect()}
    assert {i: r.prompt_turns for i, r in got.items()} == {1: 1, 2: 1, 3: 0, 4: 2, 5: 0, 6: 1}
    assert got[1].prompt == "<|user|>\nhi<|end|>\n"
    assert [tuple(s) for s in got[1].chosen] == [("<|assistant|>\n", False), ("yes<|end|>\n", True)]
    assert got[2].chosen == [] and len(got[2].rejected) == 2 and got[3].chosen == [] and got[5].rejected == []


def test_prompts_replace_columns_of_the_same_name(spark):
    turn = "array<struct<role:string,text:string>>"
    pairs = spark.createDataFrame([("old", 5, [("user", "hi")], [("user", "ho")])], f"Prompt string, n int, Chosen {turn}, rejected {turn}")
    got = format_preferences(pairs)
    assert got.columns == ["n", "prompt_turns", "prompt", "chosen", "rejected"] and got.first().prompt == ""


def test_turns_are_ordered_and_repeats_dropped(spark):
    rows = [(1, 1, "b", "y"), (1, 0, "a", "x"), (1, 0, "a", "x"), (1, None, "a", "z"), (2, 0, None, None)]
    got = collect_turns(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    assert [(r.conv_id, [t.text for t in r.turns]) for r in got] == [(1, ["x", "y"])]


def test_languages_of_held_out_texts(spark):
    stems = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ver", "ein"], "cc": ["çã", "ñe", "éu", "oi"]}
    rows = [(i, words(f"{c}{i}", 30, s), c) for c, s in stems.items() for i in range(40)]
    table = spark.createDataFrame(rows + [(99, "ka lo", None), (98, None, "aa")], "i int, text string, lang string")
    trees = fit_languages(table.where("i < 20 or i > 90"))
    got = predict_languages(table.where("i >= 20 and i < 90"), trees).collect()
    assert len(got) == 60 and all(r.lang == r.lang_pred and 0.9 < r.score <= 1 for r in got)
    odd = predict_languages(docs_of(spark, [None, "", "12 !", "ka"]), trees).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd] == ["und", "und", "und", "aa"]
    assert predict_languages(docs_of(spark, ["ka"]), fit_languages(table.limit(0))).first().lang_pred == "und"


def test_bytes_in_many_rare_contexts_are_learned(spark):
    pick = random.Random(6)
    rows = [(" ".join(pick.choice(["ka", "lo", str(pick.randrange(10**6))]) for _ in range(200)), "aa") for _ in range(20)]
    trees = fit_languages(spark.createDataFrame(rows, "text string, lang string"), min_share=0.005)
    digits = trees.symbol[list(b"0123456789")]
    assert len(set(digits)) == 10 and trees.symbol[ord("#")] not in digits


def test_text_in_no_learned_language_is_dropped(spark):
    stems = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ver", "ein"]}
    rows = [(i, words(f"{c}{i}", 30, s), c) for c, s in stems.items() for i in range(60)]
    # Made up for the test: an unlearned language, random letters, and unlabelled text of a learned language.
    letters = "".join(random.Random(4).choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(200))
    rows += [(100, words("u", 30, ["wy", "dzi", "prz", "owa"]), None), (101, letters, None), (102, words("k", 30, stems["aa"]), None), (103, "ka", None)]
    kept = known_language(spark, spark.createDataFrame(rows, "doc_id int, text string, lang string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*range(60), *range(60), 102, 103])


def test_documents_keep_columns_named_like_predictions(spark):
    rows = [(i, words(i, 30, ["ka", "lo", "mi", "tu"]), "aa", 7.5, i) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, score double, Bits_per_byte int")
    kept = known_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows


def test_unlabelled_documents_stay_if_they_have_a_letter(spark):
    rows = [(0, "ka lo", None), (1, "12 !", None), (2, None, None), (3, "", None), (4, "漢字", None)]
    kept = known_language(spark, spark.createDataFrame(rows, "doc_id int, text string, lang string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 4]


def test_language_model_counts_and_beats_word_counts(spark):
    texts = [words(i, 60, [["ka", "lo"], ["sch", "ung"]][i % 2]) for i in range(60)] + ["new words", None, ""]
    docs = docs_of(spark, texts)
    got = {r.doc_id: r for r in score_texts(docs, docs.where("doc_id < 40")).collect()}
    counts = {}
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None]
    for t in texts[:40]:
        for w in tokens(t):
            counts[w] = counts.get(w, 0) + 1
    n = sum(counts.values())
    for i, t in enumerate(texts):
        base = sum(np.log10((counts.get(w, 0) + 1) / (n + len(counts) + 1)) for w in tokens(t))
        assert got[i].base_score == pytest.approx(base) and got[i].n_tokens == len(tokens(t)) and got[i].train_tokens == n
        assert got[i].n_known == sum(w in counts for w in tokens(t))
    assert all(got[i].score > got[i].base_score for i in range(40, 60))


def test_language_model_learns_the_shares_of_pairs(spark):
    size, kinds = 300, 3  # more than two blocks of vectors
    random = np.random.default_rng(1)
    truth = random.dirichlet(np.ones(size), kinds)[np.arange(size) % kinds]
    counts = np.round(truth * 50_000).astype(int)
    context, output = np.nonzero(counts)
    pairs = spark.createDataFrame(
        list(zip(context.tolist(), output.tolist(), counts[context, output].tolist())), "context int, output int, n long"
    )
    got = 10 ** train_vectors(pairs, size).log10(*np.indices((size, size)).reshape(2, -1)).reshape(size, size)
    assert np.allclose(got.sum(1), 1, atol=1e-4)
    assert np.abs(got - truth).sum(1).max() < 0.1
    assert np.abs(truth - truth.mean(0)).sum(1).min() > 0.5  # shares without context are far off


def test_language_model_without_training_texts(spark):
    none, docs = spark.createDataFrame([], DOCS), docs_of(spark, [None, "", "a b"])
    assert score_texts(none, none).count() == 0
    got = score_texts(docs, none).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == [1, 1, 3]
    assert all(r.n_known == 0 and r.train_tokens == 0 and r.base_score == 0 and -20 < r.score <= 0 for r in got)


def test_language_model_spreads_one_over_all_texts(spark):
    known = ["ab", "cd", "ef"]
    letters = string.ascii_letters
    endings = {(ord(b) * 37 + ord(a)) % CLASSES: f"new{a}{b}" for a in letters for b in letters}
    assert len(endings) == CLASSES  # each class has its share of unknown words
    training = docs_of(spark, known * 300)
    scores = score_texts(docs_of(spark, ["", *known, *endings.values()]), training).select("score").collect()
    assert 0.9 < sum(10**r.score for r in scores) < 1  # texts of two words and more have the rest


def test_language_model_learns_more_words_from_more_text(spark, monkeypatch):
    monkeypatch.setattr("tarmac.llm.language_model.WORDS", 2)
    text = " ".join(f"{i}xx" for i in range(30))  # equal endings: only the words themselves tell what follows
    docs = docs_of(spark, [" ".join([text] * 3)] * 100)
    got = score_texts(docs, docs).first()
    assert got.score > 0.5 * got.base_score


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pick = random.Random(3)
    texts = ODD + ["".join(pick.choice("abe'srdlvmt ' \n\t1é漢.! ") for _ in range(30)) for _ in range(500)]
    got = count_tokens(docs_of(spark, texts), path).orderBy("doc_id").collect()
    library = Tokenizer.from_file(path)
    assert [r.n_tokens for r in got] == [len(library.encode(t or "", add_special_tokens=False)) for t in texts]
    assert [r.n_bytes for r in got] == [len((t or "").encode()) for t in texts]


def test_pieces_equal_the_library_and_come_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_pieces(docs_of(spark, ODD), path)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = decode_pieces(coded.withColumnRenamed("text", "before"), path).orderBy("doc_id").collect()
    assert [r.piece_ids for r in got] == [library.encode(t or "") for t in ODD]
    assert [r.text for r in got] == [t or "" for t in ODD] and all(r.restored for r in got)


def test_models_with_other_rules_are_refused(tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        right = file.read()
    for part, rule, value in [("trainer_spec", "model_type", 1), ("normalizer_spec", "remove_extra_whitespaces", True)]:
        model = sentencepiece_model_pb2.ModelProto.FromString(right)
        setattr(getattr(model, part), rule, value)
        (tmp_path / rule).write_bytes(model.SerializeToString())
        with pytest.raises(ValueError, match="SentencePiece model"):
            read_model(str(tmp_path / rule))


def test_document_groups_equal_brute_force(spark):
    pick = random.Random(5)
    texts = [None, "", "one", "One", "two words", "a b c d"]
    for _ in range(25):
        base = words(pick.random(), pick.choice([5, 9, 20, 60, 300]), ["ka", "lo", "mi", "tu", "re"]).split()
        for _ in range(pick.randint(1, 12)):
            copy = list(base)
            for _ in range(pick.randint(0, 1 + len(base) // 40)):
                copy[pick.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    split = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    sets = [{tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set() for w in split]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in group_documents(docs_of(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_document_groups_link_sets_of_very_different_size(spark):
    texts = []
    for i in range(40):  # the shorter text's n-grams are half of the longer one's
        long = [f"{i}w{k}" for k in range(27 + i)]
        texts += [" ".join(long), " ".join(long[: (24 + i + 1) // 2 + 3])]
    got = {r.doc_id: r.component_id for r in group_documents(docs_of(spark, texts), percent=50).collect()}
    assert all(got[2 * i] == got[2 * i + 1] == 2 * i for i in range(40))


def test_records_refer_to_their_response(spark):
    page = "<title>A &amp; B</title><script>x()</script><p>One<br>two</p><!-- no --> end"
    rows = [("<urn:uuid:1>", "http://a/", f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n{page}", 7), ("<urn:uuid:2>", None, None, 8), (None, "u", "x", 9)]
    records = derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, block string, own int").selectExpr("*", "'d' date"))
    got = {(r.own, r.warc_type): r for r in records.collect()}
    assert len(got) == 4 and {r.refers_to for r in got.values()} == {"<urn:uuid:1>", "<urn:uuid:2>"}
    assert got[7, "conversion"].block == "One\ntwo\nend" and "title: A & B" in got[7, "metadata"].block
    assert got[8, "conversion"].block_digest == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"  # of nothing
    assert all(r.record.startswith("WARC/1.1\r\n") for r in serialize_records(records).collect())


def test_url_rules(spark):
    rules = [UrlRule("net", "/", "block"), UrlRule("example.net", "/en/", "allow"), UrlRule("a*.org", "/?x", "block")]
    urls = ["http://Example.NET/en/1", "http://a.b.net/fr", "http://fornet/", "http://e.com/.b.net/", "http://x.abc.org/zx1", "http://b.net", None, "b.net/"]
    table = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "i int, url string, verdict string")
    got = judge_urls(table, rules).orderBy("i").collect()
    assert [r.rule for r in got] == ["example.net/en/", "net/", None, None, "a*.org/?x", None, None, None]
    assert [r.verdict for r in got] == ["allow", "block", "allow", "allow", "block", "allow", "allow", "allow"]
    long = GlobMasks([b"a" * 70 + b"*b", b"*"])  # spans two words
    data = b"a" * 70 + b"xxb" + b"a" * 69 + b"b"
    assert long.match(np.frombuffer(data, np.uint8), np.array([0, 73, 143])).tolist() == [[True, True], [False, True]]


def test_embedding_links_equal_brute_force(spark):
    random_ = np.random.default_rng(1)
    centres = random_.normal(size=(12, 8))
    x = np.concatenate([c + random_.normal(size=(15, 8)) * s for c, s in zip(centres, np.linspace(0, 0.5, 12))])
    label = random_.integers(0, 2, len(x))
    rows = [(i, [float(a) for a in v], int(k)) for i, (v, k) in enumerate(zip(x, label))]
    odd = [(900, None, 0), (901, [0.0] * 8, 0), (902, [float("nan")] * 8, 0), (903, rows[0][1], None), (904, [1.0], 0), (905, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    for options in ({}, {"rows_per_pivot": 20, "block": 10}):
        got = {r.vec_id: r for r in link_embeddings(table, **options).collect()}
        assert [got[i].n_links for i in range(len(x))] == (near.sum(1) - 1).tolist()
        reach = np.linalg.matrix_power(near.astype(float), 16) > 0
        assert [got[i].component_id for i in range(len(x))] == reach.argmax(1).tolist()
        assert all(got[i].n_links == 0 and got[i].kept for i, _, _ in odd)


def test_edited_benchmark_passages_are_found(spark):
    pick = random.Random(2)
    passages = [words(i, 25, ["ka", "lo", "mi", "tu", "re", "sa"]) for i in range(8)]
    clean = [words(100 + i, 200, ["ka", "lo", "mi", "tu", "re", "sa"]) for i in range(20)]
    texts, planted = [None, "", "x", *clean], set()
    for k, passage in enumerate(passages):
        edited = list(passage.upper().replace(" ", "  "))
        for _ in range(len(passage) // 15):
            edited[pick.randrange(len(edited))] = "z"
        planted.add((len(texts), k))
        texts.append(f"{clean[k]} {''.join(edited)} {clean[-k]}")
    benchmark = spark.createDataFrame([*enumerate(passages), (50, None), (51, "ka")], "item_id int, text string")
    got = find_passages(docs_of(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == planted
    assert find_passages(docs_of(spark, texts), benchmark.limit(0)).count() == 0


def test_each_occurrence_of_a_passage_is_found(spark):
    long, short = words(1, 60, ["ka", "lo", "mi", "tu", "re", "sa"]), "Quick fox"
    text = f"{long} and {long.replace('ka', 'kx', 2)} or {short}, {short}; {short}"
    benchmark = spark.createDataFrame([(1, long), (2, short)], "item_id int, text string")
    got = find_passages(docs_of(spark, [text]), benchmark).orderBy("start").collect()
    assert [(r.item_id, r.edits) for r in got] == [(1, 0), (1, 2), (2, 0), (2, 0), (2, 0)]
    assert [r.end - r.start for r in got] == [len(long)] * 2 + [len(short)] * 3


def test_a_passage_of_many_items_is_searched_for_once(spark, monkeypatch):
    sizes, build = [], Passages.__init__
    monkeypatch.setattr(Passages, "__init__", lambda self, ids, texts: sizes.append(len(ids)) or build(self, ids, texts))
    passage = words(1, 25, ["ka", "lo", "mi", "tu"])
    benchmark = spark.createDataFrame([(i, passage) for i in range(50)], "item_id int, text string")
    got = find_passages(docs_of(spark, [f"so {passage}", "none"]), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(0, i) for i in range(50)] and sizes == [1]
