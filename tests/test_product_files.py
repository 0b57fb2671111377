"""Typed products from JSON files with varying fields (the responses are made up for the test)."""

import json

from tollgate.plans.product_files import load_product_files


def test_fields_keep_their_json_type(spark, tmp_path):
    products = [{"id": 1, "title": " É x ", "brand": None, "price": "12.50", "rating": 4, "stock": 7, "tags": ["b", "a", "b"]},
                {"tags": [], "stock": 2.0, "id": "7", "title": 5, "price": 3, "category": "c"}, 8,
                {"id": 10**19, "price": "cheap", "rating": "4", "tags": "a", "description": ""}]
    bodies = {1: json.dumps({"total": 3, "products": products}), 2: json.dumps({"products": products})[:60], 3: '{"message": "down"}', 4: '{"products": []}',
              5: '{"products": {"id": 1}}'}
    (tmp_path / "in").mkdir()
    for name, ids in {"a": [1, 2, 3], "b": [4, 5]}.items():
        (tmp_path / "in" / f"{name}.json").write_text("".join(json.dumps({"body": bodies[i], "response_id": i}) + "\n" for i in ids))
    got = [tuple(r) for r in load_product_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).orderBy("position").collect()]
    assert got == [(1, 1, 1, " É x ", None, None, None, 12.5, 4.0, 7, ["b", "a", "b"]), (1, 2, None, None, None, "c", None, 3.0, None, None, []),
                   (1, 4, None, None, None, None, "", None, None, None, None)]
    assert sorted(r.response_id for r in spark.read.parquet(f"{tmp_path}/out/set_aside").collect()) == [2, 3, 5]
