"""Licences whose notices differ in few words."""

from tributary.llm import license_index

GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by "
       "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
TEXTS = {
    GNU.format("", "3"): ["gpl", "gpl-3.0"], GNU.format("", "2"): ["gpl", "gpl-2.0"], GNU.format("Affero ", "3"): ["agpl-3.0", "gpl"],
    GNU.format("Lesser ", "3"): ["gpl", "lgpl-3.0"], GNU.format("Lesser ", "2.1"): ["gpl", "lgpl-2.1"],
    "Licensed under CC BY-SA 3.0": ["cc-by", "cc-by-sa-3.0"], "Licensed under CC BY-SA 4.0": ["cc-by", "cc-by-sa-4.0"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by", "cc-by-nc-sa-4.0"], "Licensed under CC BY 4.0": ["cc-by", "cc-by-4.0"],
    "Licensed under the Apache License, Version 1.1": [], "Licensed under the Apache License, Version 2.0": ["apache-2.0"],
    "This is free and unencumbered software released into the public domain.": ["unlicense"],
    "Made available under the terms of the Eclipse Public License 2.0": ["epl-2.0"],
}


def test_variants_get_their_own_labels(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    assert {r.row.text: r.labels for r in license_index.scan_licences(docs).collect()} == TEXTS
