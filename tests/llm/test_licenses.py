"""Tests for license detection. Files and authors are fictional; the notices use standard wording."""

import math
import random
import textwrap
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest

from rowtide.llm import licenses, queries
from rowtide.llm.corpus import create_literal_df
from rowtide.llm.license_templates import FULL_TEXTS
from rowtide.sources.literals import create_local_df
from tests.llm.corpora import random_text, with_conflicting_columns
from tests.support import to_multiset, get_physical_plan

SCHEMA = "doc_id bigint, path string, text string"
MIT_FILE = """Copyright (c) 2020 Sam Sample. All rights reserved.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""
LGPL_HEADER = """/*
 * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
 */
int main() {}
"""
APACHE_HEADER = """# Copyright 2021 Sam Sample. All rights reserved.
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at the usual place.
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS.
"""
TAG_AND_NOTICE = (
    "/* SPDX-License-Identifier: ISC OR MIT */\n// Parts are licensed under GPLv3."
)
BSD_QUOTED = "\n# ".join(textwrap.wrap(dict(FULL_TEXTS)["BSD-2-Clause"]))
# License texts shipped with Debian, and the SPDX identifiers for those whose file names differ.
SYSTEM_TEXTS = Path("/usr/share/common-licenses")
IDENTIFIERS = {"Artistic": "NOASSERTION", "BSD": "BSD-3-Clause"}


def test_detects_notices_and_inherits_from_nearest_license_file(unforgiving):
    long_text = random_text(random.Random(1), 200_000)
    cases = [
        ("r/LICENSE", MIT_FILE, "MIT", "license_file", None),
        ("r/a.py", "x = 1", "MIT", "inherited", "r/LICENSE"),
        ("r/deep//er/b.py", None, "MIT", "inherited", "r/LICENSE"),
        (
            "r/lib/COPYING.txt",
            "      Apache License\n  Version 2.0, January 2004",
            "Apache-2.0",
            "license_file",
            None,
        ),
        ("r/lib/x/c.py", "", "Apache-2.0", "inherited", "r/lib/COPYING.txt"),
        ("r/lib/d.c", LGPL_HEADER, "LGPL-2.1", "notice", None),
        (
            "r/library/e.py",
            "a driving licence is required",
            "MIT",
            "inherited",
            "r/LICENSE",
        ),
        ("r/odd/Licence.md", "Ask me first.", "NOASSERTION", "license_file", None),
        ("r/odd/f.py", "", "NOASSERTION", "inherited", "r/odd/Licence.md"),
        ("r/two/LICENSE-MIT", "MIT License", "MIT", "license_file", None),
        ("r/two/LICENSE-ISC", "ISC License", "ISC", "license_file", None),
        ("r/two/g.py", "", "ISC AND MIT", "inherited", "r/two/LICENSE-ISC"),
        (
            "q/h.txt",
            f"{long_text}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "notice",
            None,
        ),
        (
            "q/i.py",
            "# SPDX-License-Identifier: GPL-2.0\nx = 1",
            "GPL-2.0",
            "notice",
            None,
        ),
        (
            "q/j.txt",
            "Text. All rights reserved. More text.",
            "LicenseRef-Proprietary",
            "notice",
            None,
        ),
        (
            "r/l.py",
            "# Licensed under the Elastic License, Version 2.0",
            "NOASSERTION",
            "notice",
            None,
        ),
        (
            "r/m.py",
            "# SPDX-License-Identifier: MIT AND GPL-3.0",
            "MIT AND GPL-3.0",
            "notice",
            None,
        ),
        (
            "r/n.py",
            "Licensed under the MIT License\nfor non-commercial use.",
            "NOASSERTION",
            "notice",
            None,
        ),
        (
            "r/o.py",
            "Licensed under the Apache License, Version 1.1.",
            "NOASSERTION",
            "notice",
            None,
        ),
        (
            "r/t.py",
            "This file is not licensed under the MIT License.",
            "NOASSERTION",
            "notice",
            None,
        ),
        (
            "r/u.go",
            "// Use is governed by the Business Source License.",
            "NOASSERTION",
            "notice",
            None,
        ),
        (
            "r/v.go",
            "// Use is governed by a license in the LICENSE file.",
            "MIT",
            "inherited",
            "r/LICENSE",
        ),
        (
            "r/w.py",
            "# License: Made-up " + "1." * 50_000,
            "NOASSERTION",
            "notice",
            None,
        ),
        ("r/p.c", TAG_AND_NOTICE, "GPL-3.0 AND (ISC OR MIT)", "notice", None),
        ("r/q.py", APACHE_HEADER, "Apache-2.0", "notice", None),
        ("r/r.py", f"# {BSD_QUOTED}\nimport os", "BSD-2-Clause", "notice", None),
        (
            "r/s.py",
            "# Released under the ISC License\nimport os\nimport re\nimport sys",
            "ISC",
            "notice",
            None,
        ),
        ("r/tools/license.py", "x = 1", "MIT", "inherited", "r/LICENSE"),
        ("q/k.txt", long_text, None, None, None),
        (None, "Released under the MIT licence", "MIT", "notice", None),
        (None, None, None, None, None),
    ]
    files = [(n or None, path, text) for n, (path, text, *_) in enumerate(cases)] * 2
    result_df = licenses.scan_licenses(
        with_conflicting_columns(create_local_df(unforgiving, files, SCHEMA))
    )
    assert "Python" not in get_physical_plan(result_df)
    expected = [
        (n or None, path, *result) for n, (path, _, *result) in enumerate(cases)
    ] * 2
    assert to_multiset(
        result_df, "doc_id", "path", "license", "origin", "license_path"
    ) == to_multiset(expected)


def test_reports_cosine_similarity_and_inherits_from_root_license_file(spark):
    templates = create_literal_df(
        spark, [("A", "license alpha"), ("B", "license beta")], "license", "text"
    )
    files = create_local_df(
        spark, [(1, "LICENSE", "license alpha extra"), (2, "x/y", "")], SCHEMA
    )
    rare_term_idf = 1 + math.log(3 / 2)
    template_norm_sq = 1 + 2 * rare_term_idf**2
    cosine = pytest.approx(
        template_norm_sq / math.sqrt(template_norm_sq * (template_norm_sq + 2))
    )
    result_rows = licenses.scan_licenses(files, templates).orderBy("doc_id").collect()
    expected = [("A", "license_file", cosine), ("A", "inherited", cosine)]
    assert [
        (row.license, row.origin, row.similarity) for row in result_rows
    ] == expected


def test_empty_input_returns_no_rows(spark):
    assert licenses.scan_licenses(create_local_df(spark, [], SCHEMA)).isEmpty()


def reference_match(text: str, templates: dict[str, str]) -> tuple[str, float] | None:
    def count_terms(content: str) -> Counter:
        return Counter([*content.split(), *pairwise(content.split())])

    def tfidf_vector(content: str) -> dict:
        idf = {
            term: 1 + math.log((1 + len(templates)) / (1 + count))
            for term, count in doc_freqs.items()
        }
        weights = {
            term: (1 + math.log(tf)) * idf.get(term, 1)
            for term, tf in count_terms(content).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    doc_freqs = Counter(
        term for template in templates.values() for term in count_terms(template)
    )
    text_vector = tfidf_vector(text)
    cosines = {
        license_id: sum(
            w * text_vector.get(t, 0) for t, w in tfidf_vector(template).items()
        )
        for license_id, template in templates.items()
    }
    (_, second_best), (license_id, best) = sorted(
        cosines.items(), key=lambda item: item[1]
    )[-2:]
    return (
        (license_id, best)
        if best >= licenses.MIN_SIMILARITY and best - second_best >= licenses.MIN_MARGIN
        else None
    )


def test_similarity_and_inheritance_match_reference(unforgiving):
    rng = random.Random(3)
    vocabulary = ["alpha", "beta", "gamma", "delta"]
    templates = {
        f"X{n}": " ".join(["license", *rng.choices(vocabulary, k=8)]) for n in range(5)
    }
    files = []
    for doc_id in range(300):
        folders = rng.choices("abc", k=rng.randint(1, 4))
        prefix = "LICENSE-" if rng.random() < 0.1 else ""
        text = (
            " ".join(["license", *rng.choices(vocabulary, k=rng.randint(3, 12))])
            if rng.random() < 0.7
            else "x"
        )
        files.append((doc_id, "/".join([*folders, f"{prefix}{doc_id}"]), text))
    files.append((300, "unlicensed/300", "x"))
    direct_matches = {path: reference_match(text, templates) for _, path, text in files}
    license_files = {
        path: match or ("NOASSERTION", 0)
        for path, match in direct_matches.items()
        if "LICENSE" in path
    }

    def resolve_license(path: str) -> tuple:
        if match := license_files.get(path) or direct_matches[path]:
            return match[0], pytest.approx(match[1]), None
        for folder in Path(path).parents:
            if license_paths := sorted(
                candidate
                for candidate in license_files
                if Path(candidate).parent == folder
            ):
                license_ids, cosines = zip(
                    *map(license_files.get, license_paths), strict=True
                )
                return (
                    " AND ".join(sorted(set(license_ids))),
                    pytest.approx(min(cosines)),
                    license_paths[0],
                )
        return None, None, None

    templates_df = create_literal_df(unforgiving, templates.items(), "license", "text")
    result_rows = licenses.scan_licenses(
        create_local_df(unforgiving, files, SCHEMA), templates_df
    ).collect()
    assert {
        row.path: (row.license, row.similarity, row.license_path) for row in result_rows
    } == {p: resolve_license(p) for p in direct_matches}
    assert {row.origin for row in result_rows} == {
        "notice",
        "license_file",
        "inherited",
        None,
    }


@pytest.mark.skipif(
    not SYSTEM_TEXTS.is_dir(), reason="this system ships no licence texts"
)
@pytest.mark.parametrize("with_full_texts", [False, True])
def test_identifies_system_license_files(spark, tmp_path, with_full_texts):
    texts = {
        path.name: path.read_text()
        for path in SYSTEM_TEXTS.iterdir()
        if not path.is_symlink()
    }
    templates_dir = tmp_path / "texts"
    templates_dir.mkdir()
    for name, text in texts.items():
        (templates_dir / f"{name}.txt").write_text(text)
    header = "A Made-up Project\nCopyright 2020 Sam Sample\n\n" * with_full_texts
    files = [(0, f"{name}/LICENSE", header + text) for name, text in texts.items()]
    files.append(
        (
            0,
            "rider/LICENSE",
            texts["Apache-2.0"]
            + "\nCommons Clause: no commercial sale of the Software.",
        )
    )
    create_local_df(spark, files, SCHEMA).write.parquet(str(tmp_path / "files"))
    result_df = queries.file_licenses(
        spark, str(tmp_path / "files"), str(templates_dir) if with_full_texts else None
    )
    spdx_ids = {
        name: IDENTIFIERS.get(name, name if "." in name else f"{name}.0")
        for name in texts
    }
    expected = {
        f"{name}/LICENSE": name if with_full_texts else spdx_ids[name] for name in texts
    }
    expected["rider/LICENSE"] = "Apache-2.0 AND NOASSERTION"
    assert dict(result_df.select("path", "license").collect()) == expected
