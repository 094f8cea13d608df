"""Names already in title case skip the expensive case conversion without changing the result."""

from pyspark.sql import functions as F

from lakemart.functions import text
from tests.support import evaluate_column_function


def test_accented_title_case_names_skip_case_conversion(spark, monkeypatch):
    monkeypatch.setattr(F, "initcap", lambda _: F.lit("recased"))
    names = ["Žofia Öström", "D’Éloa", "Leeds, West Yorkshire"]
    assert evaluate_column_function(spark, text.title_case, [*names, "žofia"]) == [
        *names,
        "recased",
    ]


def test_fast_path_matches_full_case_conversion_for_latin_text(spark, monkeypatch):
    templates = ("{}", "{}a", "A{}", "A{}b", "A{}B")
    values = [
        template.format(chr(code))
        for code in (*range(32, 0x250), 0x2019)
        for template in templates
    ]
    fast_path_result = evaluate_column_function(spark, text.title_case, values)
    monkeypatch.setattr(text, "_PLAIN_TITLE", "(?!)")
    assert fast_path_result == evaluate_column_function(spark, text.title_case, values)
