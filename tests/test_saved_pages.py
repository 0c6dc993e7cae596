"""Pages saved as files: paths lead back to their URLs, and bodies come back whole."""

import os
from lotline.sources.saved_pages import read_saved_pages, saved_page_path

URLS = [
    "https://a.example//b c+d%20é/?q=1&x=/p*~'",
    "https://a.example/" + "_long/.é" * 200,
    "..",
    "url=/p/1.html",
]
LISTING = """<h1 class="listing-title">2019\r\n Kia</h1><h3 class="spark-heading-5 heading seller-name"></h3>
<span class="primary-price">$1,200</span><p class="listing-mileage">none</p>\r"""


def save(spark, folder, pages):
    """Write made-up pages, given as (page_id, url, html), where their paths say."""
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    for row in table.select(saved_page_path("page_id", "url").alias("path"), "html").collect():
        path = os.path.join(folder, row.path)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as file:
            file.write(row.html)


def test_urls_and_bodies_come_back_exactly(spark, tmp_path):
    pages = [(i, url, f"\r\n{url}\r\x0b\n\n") for i, url in enumerate(URLS)] + [(9, URLS[0], "again" * 100_000)]
    save(spark, str(tmp_path), pages)
    (tmp_path / "notes.txt").write_text("not a page")
    assert sorted(map(tuple, read_saved_pages(spark, str(tmp_path)).collect())) == sorted(pages)
