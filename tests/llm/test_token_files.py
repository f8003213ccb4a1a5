"""Token files against the tokenizers library and exact round trips. All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tarmac.llm.token_files import TokenFile, pack, read_token_files, write_token_files

DOCS = "doc_id long, text string, start string"  # `start` clashes with a name in the result
ODD = [None, "", " ", "\n\t", "It's  we'll 'rx\n\n x's ", "É漢字 𝒳 ½ ΟΔΟΣ", "<|endoftext|>b a<|startoftext|>", "12 34!!", "x" * 5000, *["a b c d " * 40_000] * 3, "<|ENDOFTEXT|> Ab.'s.É=\u0338 x=\u0338.e\u0301.", "A.B-c's,d'S ", "é ́e f"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name, by_word", [("word_bpe_49k.json", True), ("word_bpe_49k.json", False), ("byte_bpe_50k.json", False)])
def test_files_hold_what_the_library_gives(spark, tmp_path, name, by_word):
    pick = random.Random(3)
    texts = ODD + ["".join(pick.choice("abe'srdlvmt ' \n\t1É漢.! ") for _ in range(30)) for _ in range(300)]
    rows = [(pick.randrange(10**6) - 1000, t, "x") for t in texts]
    rows += [(None, "without a key", "x"), rows[0], (2**40, "last", "x")]
    path = str(tmp_path / "files")
    write_token_files(spark.createDataFrame(rows, DOCS).repartition(4), path, tokenizer(name), end_id=2, by_word=by_word, file_tokens=2000)
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(tokenizer(name))
    expected = sorted((k, [*library.encode(t or "", add_special_tokens=False).ids, 2]) for k, t, _ in rows if k is not None)
    assert [(r.key, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == expected
    sizes = [len(ids) for _, ids in expected]
    assert [r.start for r in got] == [sum(sizes[:i]) for i in range(len(sizes))]
    assert len([f for f in os.listdir(f"{path}/files") if f.startswith("part-")]) > 2  # a file is closed once it has enough tokens


def test_no_documents_give_no_tokens(spark, tmp_path):
    path = str(tmp_path / "files")
    write_token_files(spark.createDataFrame([], DOCS), path, tokenizer("word_bpe_49k.json"), end_id=2, by_word=True)
    assert read_token_files(spark, path).count() == 0


def test_any_token_can_be_read_alone():
    pick = np.random.default_rng(5)
    ids = np.concatenate([pick.integers(0, 2**k, 500) for k in (1, 8, 9, 16, 17, 32)])
    pick.shuffle(ids)
    data = pack([np.array([-1, 0, 9])], [np.array([1, 0, len(ids) - 1])], [ids], 70)
    file = TokenFile(data)
    assert (file.tokens, file.place, file.keys.tolist()) == (3000, 70, [-1, 0, 9])
    assert [int(file.read(i, i + 1)[0]) for i in range(3000)] == ids.tolist()
    for a, b in [(0, 3000), (63, 65), (64, 128), (2999, 3000), (5, 5), (3000, 3000)]:
        assert file.read(a, b).tolist() == ids[a:b].tolist()
    assert [len(file.document(k)) for k in range(3)] == [1, 0, 2999] and (file.document(2) == ids[1:]).all()
    with pytest.raises(ValueError, match="whole"):
        TokenFile(data[:-1])
