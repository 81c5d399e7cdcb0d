"""Licence scans: names and versions, whole licence texts, places of sentences and odd rows. All texts are made up for the tests."""

import pytest

from rental_warehouse.llm.licenses import legal_sentences, license_digests, licenses, scan_licenses

MIT = """Copyright (c) 2020 Ann Example

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
BSD = """// Copyright 2011 Example. All rights reserved.
//
// Redistribution and use in source and binary forms, with or without
// modification, are permitted provided that the following conditions are met:
//
//  1. Redistributions of source code must retain the above copyright notice,
//     this list of conditions and the following disclaimer.
//  2. Redistributions in binary form must reproduce the above copyright notice,
//     this list of conditions and the following disclaimer in the documentation
//     and/or other materials provided with the distribution.
%s//
// THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
// AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
// IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
// DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER BE LIABLE FOR ANY DIRECT,
// INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES.
"""
ENDORSEMENT = """//  3. Neither the name of the copyright holder nor the names of its contributors
//     may be used to endorse or promote products derived from this software
//     without specific prior written permission.
"""
ADVERTISING = """//  3. All advertising materials mentioning features or use of this software
//     must display the following acknowledgement: This product includes software
//     developed by Example.
"""
GPL = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
"""
APACHE = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License.
"""


@pytest.mark.parametrize("text, expected", [
    (MIT, ["MIT"]),
    (BSD % "", ["BSD-2-Clause"]),
    (BSD % ENDORSEMENT, ["BSD-3-Clause"]),
    (GPL, ["GPL-3.0-or-later"]),
    (APACHE, ["Apache-2.0"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0-only"]),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    ("Licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", ["CC-BY-NC-SA-4.0"]),
    ("A heading\nReleased under the MIT License.\nMore text", ["MIT"]),
    ("SPDX-License-Identifier: Apache-2.0 OR MIT", ["Apache-2.0", "MIT"]),
    ("Published under the terms of the GNU LGPL v2.1 or later", ["LGPL-2.1-or-later"]),
    ("Released under Apache 2.0.", ["Apache-2.0"]),
    ("Distributed under BSD-3-Clause.", ["BSD-3-Clause"]),
    ("Available under MPL 2.0.", ["MPL-2.0"]),
    ("Released under the MIT.", ["MIT"]),
    ("// (c) 2020 Ann. All rights\n// reserved.", ["all-rights-reserved"]),
    (BSD % (ADVERTISING + ENDORSEMENT), ["BSD-4-Clause"]),
    ("All rights reserved.", ["all-rights-reserved"]),
    ("This text is in the public domain.", ["public-domain"]),
    ("Released under the MIT Licence. Released under the MIT License.", ["MIT"]),
    ("He took poetic license. Nobody gave permission.", []),
    ("Unlike things licensed under the MIT License it costs money.", []),
    ("NumPy is licensed under the BSD license.", ["BSD"]),
    ("Licensed under the MIT License, see LICENSE for details.", ["MIT"]),
    ("Apache Example and all that comes with it are released under the MIT License; its manual is under CC BY 4.0.", ["MIT", "CC-BY-4.0"]),
    ("Except where otherwise noted, content on this site is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
    ("Licensed under the MIT License, see A\nLicensed under the ISC License, see B\nC is licensed under the Zlib License", ["MIT", "ISC", "Zlib"]),
    ("License: MIT, see A\nLicense: Apache-2.0, see B", ["MIT", "Apache-2.0"]),
    ("Nothing here is licensed under the MIT License.", []),
    ("Unlike things\nlicensed under the MIT License it costs money.", []),
    ("Released under a GPL-compatible license.", []),
])
def test_licenses(text, expected):
    assert licenses(legal_sentences(text)) == expected


def test_places_of_sentences():
    text = "Über uns.\n  Title\n  Released under\nthe MIT License. We warn: no warranty at all. The end."
    known, unknown = legal_sentences(text)
    assert text[known.start:known.end] == "Released under\nthe MIT License." and known.id == "Named"
    assert text[unknown.start:unknown.end] == "We warn: no warranty at all." and unknown.id is None


def test_lists_without_full_stops():
    text = "License: MIT\nLicense: Apache-2.0\nLicense: Homemade\nLicense: GPL-3.0\nCopyright 2020 Ann\nCopyright 2021 Ben"
    found = legal_sentences(text)
    assert licenses(found) == ["MIT", "Apache-2.0", "GPL-3.0-only"]
    assert [(text[s.start:s.end], s.id) for s in found] == list(zip(text.split("\n"), ["Named", "Named", None, "Named", "Copyright", "Copyright"]))
    assert len(licenses(legal_sentences("\n".join(f"License: GPL-{i}.0" for i in range(2000))))) == 2000


def test_sentences_without_legal_terms():
    assert [s.id for s in legal_sentences("Built by us under Apache 2.0 at last. We sat under a tree. They commit under fire.")] == [None]


def test_odd_rows(spark):
    long = "word " * 300_000 + ". Released under the MIT License."
    rows = [(1, None, "a"), (2, "", "a"), (3, long, "a"), (3, long, "a"), (None, "All rights reserved.", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, licenses string")
    got = sorted((r.doc_id or 0, r.licenses, r.n_known, r.n_unknown) for r in license_digests(scan_licenses(docs)).collect())
    assert got == [(0, "all-rights-reserved", 1, 0), (1, "", 0, 0), (2, "", 0, 0), (3, "MIT", 1, 0), (3, "MIT", 1, 0)]
    assert license_digests(scan_licenses(docs.limit(0))).collect() == []


@pytest.mark.parametrize("names", [1, 50, 5000])
def test_long_lists_of_contributors(names):
    who = ", ".join(f"Contributor {k} of the Project" for k in range(names))
    text = f"""Copyright (c) 2020, {who}
All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution.

3. Neither the names of {who} nor the names of its contributors may be used to endorse or promote products derived from this software
without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY {who} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
IN NO EVENT SHALL {who} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
    assert licenses(legal_sentences(text)) == ["BSD-3-Clause"]


@pytest.mark.parametrize("text, expected", [
    ("Licensed under GPLv3.", ["GPL-3.0-only"]), ("Licensed under the LGPLv2.1+.", ["LGPL-2.1-or-later"]), ("License: GPL3", ["GPL-3.0-only"]),
])
def test_versions_without_a_space(text, expected):
    assert licenses(legal_sentences(text)) == expected
