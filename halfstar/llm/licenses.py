"""Which licence applies to each file of a source tree or document collection.

Lines are compared with the licences' usual notices, and whole licence files and the opening
comments of sources with whole licence texts and file headers, as TF-IDF vectors by cosine. A file without a notice inherits the licence of the nearest
directory above it that has a licence file. Everything runs in Spark's own operators.
"""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.sources.storage import written
from halfstar.sources.tables import table_path

#: Usual notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004"],
    "MIT": ["Released under the MIT License.", "The MIT License (MIT)"],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ],
    "GPL-2.0": ["This program is licensed under the GNU General Public License, version 2."],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License."],
    "MPL-2.0": ["This file is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Creative Commons Attribution 4.0 International"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "Creative Commons Attribution-NonCommercial 4.0 International"],
}
#: Usual headers of source files. Whole licence texts lie in the folder ``license_texts``.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
} | {
    name: f"""This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}
        as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
        later version. This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
        even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} for more
        details. You should have received a copy of the GNU {kind} along with this {what}. If not, see
        http://www.gnu.org/licenses/."""
    for name, what, kind, version in (
        ("GPL-2.0", "program", "General Public License", 2),
        ("GPL-3.0", "program", "General Public License", 3),
        ("LGPL-2.1", "library", "Lesser General Public License", 2.1),
        ("LGPL-3.0", "library", "Lesser General Public License", 3),
        ("AGPL-3.0", "program", "Affero General Public License", 3),
    )
}
#: Cosine from which a text is a licence's notice.
COSINE = 0.7
#: Names of files that state the licence of their whole directory.
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([.-].*)?$"

_COMMENT_LINE = r"^\s*(#|//|--|;|%|<\?|$)"
_COMMENT_START = r"^\s*(#|//|--|;|%|<\?|<!--|/\*|\"\"\"|''')"
_SEPARATORS = r"[^\p{L}\p{N}.+]+|\.(?=\s|$)"


def _tokens(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _SEPARATORS), lambda t: t != "")


def _notice_tokens(text: str) -> list[str]:
    import re

    return [t for t in re.split(r"[^\w.+]+|\.(?=\s|$)", text.lower()) if t]


def _weight(n_docs: int, frequency: Column) -> Column:
    return F.log((F.lit(n_docs) + 1) / (F.coalesce(frequency, F.lit(0)) + 1)) + 1


def _opening_comment(text: Column) -> Column:
    """The comment lines that a text begins with and the block comment after them."""
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda line: line.rlike(_COMMENT_LINE)), False)
    n = F.when(code == 0, F.size(lines)).otherwise(code - 1).cast("int")
    rest = F.ltrim(F.array_join(F.slice(lines, n + 1, F.size(lines)), "\n"))
    block = F.when(rest.startswith("/*"), F.substring_index(rest, "*/", 1)).when(
        rest.startswith("<!--"), F.substring_index(rest, "-->", 1)
    )
    for quotes in ('"""', "'''"):
        block = block.when(rest.startswith(quotes), F.substring_index(F.substring(rest, 4, 1 << 30), quotes, 1))
    return F.concat_ws("\n", F.array_join(F.slice(lines, 1, n), "\n"), block)


def _templates() -> list[tuple[str, bool, Counter]]:
    """Licence, whether it is held against whole headers and files, and how often its tokens occur."""
    texts = [(name, False, text) for name, texts in NOTICES.items() for text in texts]
    texts += [(name, True, text) for name, text in HEADERS.items()]
    folder = Path(__file__).parent / "license_texts"
    texts += [(path.stem, True, path.read_text(encoding="utf-8")) for path in sorted(folder.glob("*.txt"))]
    return [(name, whole, Counter(_notice_tokens(text))) for name, whole, text in texts]


def find_notices(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """The licence notices in all files: ``path``, ``line_no`` (from 0; null if the whole licence
    file or opening comment matches), ``license`` and ``cosine``. Each is its best licence's
    notice only.

    Token weights come from the whole collection. A line can only reach the cosine if it
    holds one of a licence's weightiest tokens, so only such lines are compared; none that
    could match is left out. In whole texts, repeated tokens count by their logarithm, as
    any two long texts repeat the same common words.
    """
    spark = files.sparkSession
    rows = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text")).where("text is not null")
    token = rows.select(F.explode(F.array_distinct(_tokens(F.col("text")))).alias("token"))
    frequency = written(token.groupBy("token").agg(F.count("*").alias("files")), "token-frequency")
    n_docs = rows.count()

    templates = _templates()
    listed = sorted({t for *_, tokens in templates for t in tokens})
    known = {r.token: r.files for r in frequency.where(F.col("token").isin(listed)).collect()}
    weights = {t: math.log((n_docs + 1) / (known.get(t, 0) + 1)) + 1 for t in listed}
    vectors, telling = [], set()
    for i, (name, whole, tokens) in enumerate(templates):
        vector = {t: (1 + math.log(n) if whole else n) * weights[t] for t, n in tokens.items()}
        norm = math.sqrt(sum(w * w for w in vector.values()))
        vectors += [(name, i, whole, t, w / norm) for t, w in vector.items()]
        # Without these, a line shares too little of the notice for the cosine.
        rest = 1.0
        for t, w in sorted(vector.items(), key=lambda x: (-x[1], x[0])):
            if whole or rest < COSINE**2:
                break
            telling.add(t)
            rest -= (w / norm) ** 2
    schema = "license string, wording int, whole boolean, token string, share double"
    notice = F.broadcast(spark.createDataFrame(vectors, schema))

    lines = rows.select("path", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.select("path", "line_no", _tokens(F.col("line")).alias("tokens"))
    lines = lines.where(F.arrays_overlap("tokens", F.array(*[F.lit(t) for t in sorted(telling)])))
    licence_file = F.coalesce(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE), F.lit(False))
    text = F.when(licence_file, F.col("text")).otherwise(_opening_comment(F.col("text")))
    wholes = rows.where(licence_file | F.col("text").rlike(_COMMENT_START))
    units = lines.unionByName(wholes.select("path", F.lit(-1).alias("line_no"), _tokens(text).alias("tokens")))
    counted = units.select("path", "line_no", F.explode("tokens").alias("token")).groupBy("path", "line_no", "token").count()
    counted = written(counted, "line-tokens").join(frequency, "token", "left")
    whole = F.col("line_no") < 0
    times = F.when(whole, 1 + F.log("count")).otherwise(F.col("count"))
    weighted = written(
        counted.select("path", "line_no", whole.alias("whole"), "token", (times * _weight(n_docs, F.col("files"))).alias("weight")),
        "line-vectors",
    )
    norm = weighted.groupBy("path", "line_no").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    product = weighted.join(notice, ["whole", "token"]).groupBy("path", "line_no", "license", "wording")
    cosine = product.agg(F.sum(F.col("weight") * F.col("share")).alias("product")).join(norm, ["path", "line_no"])
    cosine = cosine.withColumn("cosine", F.col("product") / F.col("norm")).where(F.col("cosine") >= COSINE)
    best = F.max(F.struct("cosine", "license"))
    found = cosine.groupBy("path", "line_no").agg(best.alias("best"))
    line_no = F.when(F.col("line_no") >= 0, F.col("line_no")).alias("line_no")
    return found.select("path", line_no, "best.license", "best.cosine")


def file_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """Every file's ``path`` and ``license``, with ``origin``: ``notice`` (in the file),
    ``directory`` (inherited; ``directory`` says from where) or null if there is none.

    A file with several notices has the one that fits best. A licence file covers its
    directory and all below it, down to the next licence file. Licence files are told by
    their names. A null path gives no licence; rows that repeat a path are kept.
    """
    notices = find_notices(files, path_col, text_col)
    own = notices.groupBy("path").agg(F.max(F.struct("cosine", "license")).getField("license").alias("own"))
    own = written(own, "own-licences")
    parts = F.split("path", "/")
    depth = F.size(parts) - 1
    name = F.element_at(parts, -1)
    above = own.where(name.rlike(LICENCE_FILE)).select(
        F.array_join(F.slice(parts, 1, depth), "/").alias("above"), F.col("own").alias("granted")
    )
    above = above.groupBy("above").agg(F.min("granted").alias("granted"))

    rows = files.select(F.col(path_col).alias("path"))
    rows = rows.withColumn("inside", F.array_join(F.slice(parts, 1, F.greatest(depth, F.lit(0))), "/"))
    folders = rows.select("inside").distinct()
    steps = F.split("inside", "/")
    up = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (
        folders.select("inside", F.posexplode(F.array_distinct(up)).alias("level", "above"))
        .join(above, "above")
        .groupBy("inside")
        .agg(F.max(F.struct("level", "above", "granted")).alias("nearest"))
    )
    nearest = written(nearest, "folder-licences")
    return (
        rows.join(own, "path", "left")
        .join(nearest, "inside", "left")
        .select(
            F.col("path").alias(path_col),
            F.coalesce("own", "nearest.granted").alias("license"),
            F.when(F.col("own").isNotNull(), "notice").when(F.col("nearest").isNotNull(), "directory").alias("origin"),
            F.when(F.col("own").isNull(), F.col("nearest.above")).alias("directory"),
        )
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence of every document by its own notices. The collection has no licence files
    that others could inherit from; a document without a notice has no licence."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    path = F.concat_ws("/", "source", "lang", F.col("doc_id").cast("string"))
    found = file_licenses(docs.select(path.alias("path"), "text"))
    return found.select(F.element_at(F.split("path", "/"), -1).cast("long").alias("doc_id"), "*")
