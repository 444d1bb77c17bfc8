"""Wordings by which licences are recognised: whole texts, file headers and short statements."""

from __future__ import annotations

import os

FOLDER = os.path.join(os.path.dirname(os.path.abspath(__file__)), "license_texts")

# Whole texts in FOLDER: licence, file, words without which a text is another one.
FILES = [
    ("Apache-2.0", "Apache-2.0", "apache"), ("CC0-1.0", "CC0-1.0", "cc0"),
    ("GPL-2.0", "GPL-2", "gnu general"), ("GPL-3.0", "GPL-3", "gnu general"),
    ("LGPL-2.0", "LGPL-2", "gnu library"), ("LGPL-2.1", "LGPL-2.1", "gnu lesser"),
    ("LGPL-3.0", "LGPL-3", "gnu lesser"), ("MPL-1.1", "MPL-1.1", "mozilla netscape"),
    ("MPL-2.0", "MPL-2.0", "mozilla"),
]

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions: The above copyright notice and this permission notice shall be
included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS",
WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""
BSD_START = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. """
BSD_THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission. """
BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS
OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License."""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of
the {name} as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version. This program is distributed in the hope that it will be useful, but
WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR
PURPOSE. See the {name} for more details. You should have received a copy of the {name} along with this
program. If not, see <https://www.gnu.org/licenses/>."""
# What the Affero licence adds to the text of GPL-3.0.
REMOTE_USE = """Remote Network Interaction. Notwithstanding any other provision of this License, if you
modify the Program, your modified version must prominently offer all users interacting with it remotely
through a computer network an opportunity to receive the Corresponding Source of your version."""

GNU = [("GPL", "GNU General Public License", "general", ("1", "2", "3")),
       ("LGPL", "GNU Lesser General Public License", "lesser", ("2.1", "3")),
       ("LGPL", "GNU Library General Public License", "library", ("2",)),
       ("AGPL", "GNU Affero General Public License", "affero", ("3",))]
# Names for statements that leave the version open; any that names one goes before.
UNVERSIONED = ("AGPL", "GPL", "LGPL")

CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
STATEMENTS = ("Licensed under the", "Released under the", "This work is licensed under the")


def usual_templates() -> list[tuple[str, str, str]]:
    """Licence, wording and the words that a text must have to be taken for it."""
    found = [("MIT", MIT, "granted sublicense"), ("ISC", ISC, "granted fee"),
             ("BSD-2-Clause", BSD_START + BSD_END, "redistributions"),
             ("BSD-3-Clause", BSD_START + BSD_THIRD + BSD_END, "redistributions endorse"),
             ("Apache-2.0", APACHE_HEADER, "apache 2.0"), ("MPL-2.0", MPL_HEADER, "mozilla 2.0")]
    for name, file, words in FILES:
        with open(os.path.join(FOLDER, file + ".txt"), encoding="utf-8") as text:
            found.append((name, text.read(), words))
        if name == "GPL-3.0":
            affero = found[-1][1].replace("GNU GENERAL", "GNU AFFERO GENERAL") \
                .replace("GNU General", "GNU Affero General")
            found.append(("AGPL-3.0", affero + REMOTE_USE, "affero remote"))

    named = [("MIT", "MIT License", "mit"), ("ISC", "ISC License", "isc"),
             ("BSD-2-Clause", "BSD 2-Clause License", "bsd 2"),
             ("BSD-3-Clause", "BSD 3-Clause License", "bsd 3"),
             ("Apache-1.1", "Apache License, Version 1.1", "apache 1.1"),
             ("Apache-2.0", "Apache License, Version 2.0", "apache 2.0"),
             ("Apache-2.0", "Apache 2.0 License", "apache 2.0"),
             ("MPL-1.1", "Mozilla Public License, version 1.1", "mozilla 1.1"),
             ("MPL-2.0", "Mozilla Public License, version 2.0", "mozilla 2.0"),
             ("CC0-1.0", "CC0 1.0 Universal", "cc0")]
    for short, name, word, versions in GNU:
        named += [(short, name, f"gnu {word}"), (short, f"{short} License", short.lower())]
        for version in versions:
            full = version if "." in version else version + ".0"
            license = f"{short}-{full}"
            found.append((license, GNU_HEADER.format(name=name, version=version), f"{word} {version}"))
            named += [(license, f"{name}, version {version}", f"{word} {version}"),
                      (license, f"{name} v{full}", f"{word} v{full}"),
                      (license, f"{name} v{version}", f"{word} v{version}"),
                      (license, f"{short}v{version}", f"{short}v{version}".lower()),
                      (license, f"{short} version {version}", f"{short} {version}".lower()),
                      (license, f"{short} {full}", f"{short} {full}".lower())]
    found += [(license, f"{start} {name}", words) for license, name, words in named
              for start in STATEMENTS]
    for kind, name in CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            license, words = f"CC-{kind}-{version}", f"{kind.replace('-', ' ').lower()} {version}"
            long_words = f"{name.replace('-', ' ').lower()} {version}"
            found += [
                (license, f"Licensed under CC {kind} {version}", "cc " + words),
                (license, f"Licensed under a Creative Commons {name} {version} International License",
                 "creative " + long_words),
                (license, f"Licensed under a Creative Commons {name} {version} International License "
                          f"CC {kind} {version}", f"{words} {long_words}"),
                (license, f"License: https://creativecommons.org/licenses/{kind.lower()}/{version}/",
                 "creativecommons.org " + words)]
    return found
