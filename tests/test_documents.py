from helpers import rows, ts
from wharf.functions.xml_rows import CHILD_SCHEMA, children_batches, extract_batches, extract_schema

STAGE = "file_name string, line_no bigint, line string, last_modified timestamp_ntz"


def docs(spark, lines):
    st = spark.createDataFrame([("stage/books/b.json", i + 1, s, ts("2024-03-01 00:00:00")) for i, s in enumerate(lines)],
                               STAGE)
    return st.selectExpr("file_name", "line_no", "line", "try_parse_json(line) AS doc")


# made-up book documents; the fourth is deliberately truncated JSON
BOOKS = [
    '{"_id": {"$oid": "o1"}, "author": ["A", "B"], "title": "T1", "booktitle": "BT", "year": "2004", "type": "article"}',
    '{"_id": {"$oid": "o2"}, "author": ["C"], "title": "T2", "year": ["1999", "2000"], "type": "book"}',
    '{"_id": {"$oid": "o3"}, "Author": ["x"], "title": "T3", "type": "book", "year": null}',
    '{"_id": {"$oid": "o4"}, "author": ["D"], "title": "T4"',
    '{"_id": {"$oid": "o5"}, "author": [], "title": "T5", "year": "20x4", "type": "article"}',
]


# made-up auction notices; the second is deliberately malformed XML
XML = [
    '<ns:a xmlns:ns="urn:x"><ns:notice id="7"><Title0>t</Title0><Amount1>12</Amount1><Empty/><Currency2>EUR</Currency2></ns:notice></ns:a>',
    '<ns:a xmlns:ns="urn:x"><ns:notice id="8"><Title0>broken',
    '<r><notice id="9"><Amount1>x1</Amount1></notice></r>',
]


def test_xml_children_and_extract(spark):
    lines = spark.createDataFrame([("stage/auctions/a.xml", i + 1, s) for i, s in enumerate(XML)],
                                  "file_name string, line_no bigint, line string")
    kids = rows(lines.mapInPandas(children_batches, CHILD_SCHEMA), "line_no", "notice_id", "child_index", "element_name", "content")
    assert kids == [(1, 7, 0, "Title0", "t"), (1, 7, 1, "Amount1", "12"), (1, 7, 2, "Empty", None),
                    (1, 7, 3, "Currency2", "EUR"), (3, 9, 0, "Amount1", "x1")]
    fields = ["Title0", "Amount1", "Currency2", "Deadline3"]
    ex = rows(lines.mapInPandas(extract_batches(fields), extract_schema(fields)),
              "line_no", "notice_id", "root_name", "title0", "amount1", "deadline3")
    assert ex == [(1, 7, "ns:a", "t", "12", None), (3, 9, "r", None, "x1", None)]
