from tallyhouse.llm.licenses import NOTICES, TEXTS, find_licenses


def test_notices_are_found_whole_or_nearly(spark):
    long = NOTICES["CC-BY-SA-4.0"]
    rows = [(1, f"Some words. {NOTICES['MIT']} More words.", "x"), (2, "x " * 3000 + long.upper() + " end", "x"), (3, "under the MIT License", "x"),
            (4, None, "x"), (5, "", "x"), (5, long, "x"), (6, long.replace("International", "Regional"), "x"), (None, NOTICES["GPL-3.0"], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string")
    got = {(r.doc_id, r.license, r.start) for r in find_licenses(docs).collect() if r.containment == 1}
    assert got == {(1, "MIT", 2), (2, "CC-BY-SA-4.0", 3000), (5, "CC-BY-SA-4.0", 0), (None, "GPL-3.0", 0)}
    assert find_licenses(docs.limit(0)).count() == 0


def test_license_texts_and_headers_as_projects_print_them(spark):
    # Made-up projects; the license wording is that of real files.
    mit = """MIT License

Copyright (c) 2021 Some Person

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
SOFTWARE."""
    conditions = """// Redistribution and use in source and binary forms, with or without
// modification, are permitted provided that the following conditions are met:
//  * Redistributions of source code must retain the above copyright notice, this
//    list of conditions and the following disclaimer.
//  * Redistributions in binary form must reproduce the above copyright notice,
//    this list of conditions and the following disclaimer in the documentation
//    and/or other materials provided with the distribution.
"""
    names = """//  * Neither the name of Example Inc. nor the names of its contributors may be
//    used to endorse or promote products derived from this software without
//    specific prior written permission.
"""
    disclaimer = """// THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
// ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
// WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
// IN NO EVENT SHALL THE COPYRIGHT OWNER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
// INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT
// NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
// PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
// WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
// ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
// POSSIBILITY OF SUCH DAMAGE.
"""
    header = """# This file is part of Frob. Frob is free software.
# This program is free software: you can redistribute it and/or modify it under the
# terms of the GNU {0}General Public License as published by the Free Software
# Foundation, either version 3 of the License, or (at your option) any later version.
#
# This program is distributed in the hope that it will be useful, but WITHOUT ANY
# WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
# PARTICULAR PURPOSE. See the GNU {0}General Public License for more details.
#
# You should have received a copy of the GNU {0}General Public License along with
# this program. If not, see <http://www.gnu.org/licenses/>.
import os"""
    isc = (TEXTS / "ISC.txt").read_text().replace("THE AUTHOR", "SOME PERSON")
    cases = [(mit, {"MIT"}), (conditions + names + disclaimer, {"BSD-3-Clause"}), (conditions + disclaimer, {"BSD-2-Clause"}),
             (header.format(""), {"GPL-3.0"}), (header.format("Lesser "), {"LGPL-3.0"}), (header.format("Affero "), {"AGPL-3.0"}), (isc, {"ISC"}),
             ("This project is licensed under the MIT License - see the file.", {"MIT"}), ("Frob is distributed under the GNU GPL v2.", {"GPL-2.0"}),
             (conditions + disclaimer + "Parts are released under the MIT License.", {"BSD-2-Clause", "MIT"}),
             ("The museum grants free entry to any person with a copy of this notice.", set())]
    cases += [((TEXTS / f"{name}.txt").read_text(), {name}) for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "CC0-1.0", "MPL-2.0", "Apache-2.0")]
    docs = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = [(r.doc_id, r.license) for r in find_licenses(docs).collect()]
    assert sorted(got) == sorted((k, name) for k, (_, names) in enumerate(cases) for name in names)
