"""Licence texts and notices among documents, found by the digest of their canonical form.

Copies of a licence differ in case, punctuation, line breaks, spelling, title and
copyright lines. The canonical form drops these differences; its digest is looked
up among those of known texts. Whole documents are looked up, and their lines,
where notices stand.
"""

from __future__ import annotations

import re
from importlib import resources
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings that count as equal: the one on the left is replaced by the one on the right.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "acknowledgement": "acknowledgment",
    "merchantibility": "merchantability",
    "non infringement": "noninfringement",
    "copyright holder": "copyright owner",
    "copyright holders": "copyright owners",
    "v2": "version 2",
    "v3": "version 3",
    "http": "https",
}
_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_BSD_START = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
_BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software."""
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
#: The long names of the Creative Commons licences, each in the spellings in use.
_CC_NAMES = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-NC": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivatives", "Attribution-No Derivative Works"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-Non-Commercial-Share Alike"],
    "BY-NC-ND": [
        "Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs",
        "Attribution-Non-Commercial-No Derivatives", "Attribution-Non-Commercial-No Derivative Works",
    ],
}
#: Their versions, with what follows the number in the long name. Notices without a version are known too.
_CC_VERSIONS = {"": "", "1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
_CC_STARTS = ["", "License:", "Licensed under", "Released under", "Published under", "Distributed under", "Available under"]
_CC_SUBJECTS = ["work", "article", "document", "text", "content", "page", "book", "project", "dataset"]


def _creative_commons() -> list[tuple[str, str]]:
    """Notices of every Creative Commons licence and version, with its short and its long name."""
    starts = _CC_STARTS + [f"This {subject} is licensed under" for subject in _CC_SUBJECTS]
    found = []
    for (terms, names), (version, scope) in product(_CC_NAMES.items(), _CC_VERSIONS.items()):
        license = f"CC-{terms}-{version}".rstrip("-")
        short = f"CC {terms} {version}"
        wordings = [short, f"Creative Commons {terms} {version}"]
        for name in names:
            long = f"Creative Commons {name} {version}"
            wordings += [long, f"{long} {scope}", f"{long} {scope} ({short})", f"{long} {scope} License ({short})"]
        wordings += [f"{wording} License" for wording in wordings if not wording.endswith(")")]
        notices = [f"{start} {article} {wording}" for start in starts for article in ("", "a", "the") for wording in wordings]
        url = f"https://creativecommons.org/licenses/{terms.lower()}/{version}"
        view = f"To view a copy of this license, visit {url}"
        letter = "or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA."
        whole = [notice for notice in notices if notice.startswith("This work ")] if version else []
        notices += [f"{notice}. {end}" for notice in whole for end in (view, f"{view} {letter}")]
        found += [(license, notice) for notice in dict.fromkeys(" ".join(notice.split()) for notice in notices)]
        if version:
            found += [(license, url), (license, view), (license, f"{view} {letter}")]
    return found


#: Short licence texts and notices by their usual short names.
KNOWN_TEXTS = [
    ("MIT", _MIT_GRANT + _WARRANTY),
    ("ISC", f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies." + _ISC_WARRANTY),
    ("0BSD", f"{_ISC_GRANT}." + _ISC_WARRANTY),
    ("BSD-2-Clause", _BSD_START + _BSD_WARRANTY),
    ("BSD-3-Clause", _BSD_START + _BSD_NAMES + _BSD_WARRANTY),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *_creative_commons(),
]


#: Lines that say who owns the text, and those that reserve all rights.
_OWNER_LINES = (
    r"(?im)^[^\p{L}\n]*(?:(?:copyright|\(c\)|©)\s*(?:\(c\)|©|\d{4}|[\[{<]).*|all rights reserved[^\p{L}\p{N}\n]*)$"
)
#: The owner whose name must not be used in advertising, in BSD licences.
_OWNER_NAMES = r"neither the names? of .{1,120}? nor the names of"
#: A line that only names a licence, such as "The MIT License (MIT)", and the version and address lines below it.
_TITLE = (
    r"(?:(?![^\n]*\b(?:under|this)\b)(?:\S{1,30}+[ \t]++){0,7}licen[sc]e(?=[ \t]*+(?:[^\p{L} \t]|version|v\d|text))[^\n]{0,60}"
    r"|creative commons legal code|cc0 1\.0 universal|mit|isc|0bsd|bsd[ -]\d[ -]clause)[^\p{L}\p{N}\n]*+\n"
)
_TITLES = (
    rf"(?i)\A[^\p{{L}}\p{{N}}]*+{_TITLE}"
    rf"(?:[^\p{{L}}\p{{N}}]*+(?:{_TITLE}|(?:version \d[^\n]{{0,40}}|https?://\S{{1,80}})[^\p{{L}}\p{{N}}\n]*+\n))*"
)
#: Where the terms of a long licence end. Advice on how to apply them follows, and many copies leave it out or fill it in.
_END = "END OF TERMS AND CONDITIONS"
_EXAMPLE = "Copyright [yyyy]"
#: The address of the Free Software Foundation, which has moved, in its licences; newer copies name web pages instead.
_FSF_ADDRESS = r"(?:51 Franklin|59 Temple|675 Mass)[^<>]{10,50}?USA"
_FSF_ADDRESSES = [
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA", "https://fsf.org/",
]
_FSF_LETTER = rf"write to the Free\s+Software\s+Foundation,\s+Inc\.,\s+{_FSF_ADDRESS}"


def whole_texts() -> list[tuple[str, str]]:
    """The full texts of common licences, with and without the advice after their terms."""
    found = []
    for file in sorted(resources.files(__package__).joinpath("license_texts").iterdir(), key=lambda file: file.name):
        license, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        terms, end, _ = text.partition(_END)
        for form in dict.fromkeys((text, text.partition(_EXAMPLE)[0], terms + end, terms)):
            found.append((license, form))
            if re.search(_FSF_ADDRESS, form):
                found += [(license, re.sub(_FSF_ADDRESS, address, form)) for address in _FSF_ADDRESSES]
                online = re.sub(_FSF_LETTER, "see https://www.gnu.org/licenses/", form)
                found.append((license, re.sub(_FSF_ADDRESS, "https://fsf.org/", online)))
    return found


def canonical(text: Column) -> Column:
    """The text without title and copyright lines, case and punctuation, in one spelling and with single blanks."""
    text = F.regexp_replace(F.regexp_replace(text, _OWNER_LINES, " "), _TITLES, " ")
    text = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for other, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(f" {other} "), F.lit(f" {usual} "))
    return F.trim(F.regexp_replace(text, _OWNER_NAMES, "neither the name of the copyright owner nor the names of"))


def find_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", known: DataFrame | None = None
) -> DataFrame:
    """``(id, digest, license, notices)``, one row for each row of ``docs``.

    ``digest`` is the SHA-256 of the whole text's canonical form and ``license``
    the known text that has it, or null. ``notices`` lists the known texts that
    stand alone on a line, in order of their names. ``known`` may give other texts as
    ``(license, text)``; it is joined by digest whatever its size. If a digest
    has several names, the first in order counts. Null and empty texts have the
    digest of the empty text and match nothing.
    """
    spark = docs.sparkSession
    if known is None:
        known = spark.createDataFrame(KNOWN_TEXTS + whole_texts(), "license string, text string")
    digests = (
        known.select("license", canonical(F.col("text")).alias("form")).where(F.col("form") != "")
        .groupBy(F.sha2("form", 256).alias("digest")).agg(F.min("license").alias("license"))
    )
    text = F.coalesce(F.col(text_col), F.lit(""))
    whole = docs.select(F.col(id_col).alias("id"), F.sha2(canonical(text), 256).alias("digest"))
    lines = docs.select(F.struct(F.col(id_col).alias("id")).alias("doc"), F.explode(F.split(text, "\n")).alias("line"))
    # Lines without a letter or digit match nothing, and a corpus has very many of them.
    notices = (
        lines.where(F.col("line").rlike(r"[\p{L}\p{N}]")).select("doc", F.sha2(canonical(F.col("line")), 256).alias("digest"))
        .join(digests, "digest").groupBy("doc").agg(F.sort_array(F.collect_set("license")).alias("notices"))
        .select(F.col("doc.id").alias("noticed"), "notices")
    )
    found = whole.join(digests, "digest", "left")
    return found.join(notices, found["id"].eqNullSafe(notices["noticed"]), "left").select(
        "id", "digest", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )
