"""The training sample of language identification, with texts that have very many copies."""

from scorewatch.llm import language


def test_copies_of_a_text_count_once_in_training(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_TEXTS", 20)
    # Made up for the test: two languages, one of them known from many copies of four texts.
    rows = [(f"the thing and which {i}" + " other words" * (i % 3), "en") for i in range(40)]
    rows += [(f"zzqq kkvv jjzz {word}", "xx") for word in ("qqkk", "vvjj", "zzkk", "jjqq")] * 1000
    df = spark.createDataFrame(rows, "text string, lang string")
    found = language.Identifier(language.train(df)).identify(["zzqq vvjj kkvv", "which other thing"])
    assert [name for name, _ in found] == ["xx", "en"]
