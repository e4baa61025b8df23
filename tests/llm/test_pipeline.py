"""The corpus pipeline from end to end, on documents made up for the test."""

import os
import random
import uuid

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rentalmart.llm import packing, secrets
from rentalmart.llm.queries import BYTE_RANKS, tokenizer_file
from rentalmart.session import shared_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=6)) for _ in range(n))


def test_pipeline_keeps_what_it_should_and_leaves_no_working_tables(spark):
    rng = random.Random(11)
    texts = {i: _text(rng, 90) for i in range(30)}
    passage = _text(rng, 60)
    texts[30], texts[31] = f"{_text(rng, 40)} {passage}", f"{passage} {_text(rng, 40)}"
    texts[32] = texts[3] + " end"  # a near copy
    texts[33] = texts[4]  # an exact one
    texts[34] = _text(rng, 80, "αβγδεζηθ")  # in no known language
    texts |= {35: None, 36: "", 37: f"{_text(rng, 50)} api_key = 'Zx81kLm2Qp' <|endoftext|>"}
    rows = [(i, text, "xx", "s", len(text or "")) for i, text in texts.items()]
    folder = f"{shared_root(spark)}/{uuid.uuid4().hex}"
    spark.createDataFrame([*rows, rows[5], (None, texts[6], "xx", "s", 1)], SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")

    before = set(os.listdir(f"{shared_root(spark)}/rentalmart")) if os.path.isdir(f"{shared_root(spark)}/rentalmart") else set()
    packed = corpus_pipeline.run(spark, folder).groupBy("doc_id").agg(F.sum("length").alias("n"), F.count("*").alias("pieces"))
    found = {r.doc_id: r.n for r in packed.collect()}
    left = set(os.listdir(f"{shared_root(spark)}/rentalmart")) - before
    assert not [name for name in left if "work" in name]

    model = Tokenizer.from_file(os.path.join(os.path.dirname(tokenizer_file(BYTE_RANKS)), "byte_bpe_50k.json"))
    clean = set(range(32)) | {37}
    assert clean <= set(found) <= clean | {35, 36}
    wanted = texts | {31: texts[31].replace(passage, ""), 37: texts[37].replace("api_key = 'Zx81kLm2Qp", "[SECRET]")}
    for doc_id in clean:
        assert found[doc_id] == len(model.encode(wanted[doc_id], add_special_tokens=False).ids) + 1


def test_ids_of_texts_with_the_end_mark():
    model = Tokenizer.from_file(os.path.join(os.path.dirname(tokenizer_file(BYTE_RANKS)), "byte_bpe_50k.json"))
    encoder = packing.ByteEncoder(tokenizer_file(BYTE_RANKS))
    for text in ("<|endoftext|>", "a <|endoftext|> b", "x<|endoftext|><|endoftext|>\n y", " <|endoftext|", "<|EndOfText|>"):
        ids = model.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids)


def test_private_keys_of_other_forms_and_ordinary_prose(spark):
    # The keys are made up for the test.
    body = "\n".join(["lQOYBF" + "aB3/" * 14] * 3)
    pgp = f"-----BEGIN PGP PRIVATE KEY BLOCK-----\nVersion: GnuPG v2\n\n{body}\n=Ab1/\n-----END PGP PRIVATE KEY BLOCK-----"
    cut = f"-----BEGIN RSA PRIVATE KEY-----\n{body}\nMIIE"
    texts = {f"a {pgp} b": "a [SECRET] b", f"a {cut}": "a [SECRET]",
             f"{cut[:-5]}\n\nThen the words go on.": "[SECRET]\n\nThen the words go on.",
             "The secret: patience.": "The secret: patience.", "token = Ring-Netz.": "token = Ring-Netz.",
             "token: q7Rt55zz.": "[SECRET]", "password='patience'": "[SECRET]'"}
    docs = spark.createDataFrame([(i, text, "en", "s", 0) for i, text in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert list(texts.values()) == [found[i] for i in range(len(texts))]
