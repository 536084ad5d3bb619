"""Full texts of licences, and the phrases of which one-line licence notices are made.

Short texts stand here, long ones in the folder ``license_files``.
"""

import pkgutil
import re
from itertools import product
from typing import List

WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

""" + WARRANTY

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted"""
ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
ISC = ISC_GRANT + """, provided that the above copyright notice and this permission notice appear in all copies.

""" + ISC_WARRANTY
ZERO_BSD = ISC_GRANT + ".\n\n" + ISC_WARRANTY

BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

"""
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.

"""
BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""

# Licence identifier to full text, without title and copyright line.
FULL_TEXTS = {
    "MIT": MIT,
    "ISC": ISC,
    "0BSD": ZERO_BSD,
    "BSD-2-Clause": BSD_GRANT + BSD_WARRANTY,
    "BSD-3-Clause": BSD_GRANT + BSD_NAMES + BSD_WARRANTY,
    "Zlib": ZLIB,
}

# Titles that may stand above a full text.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "0BSD": ["Zero-Clause BSD", "BSD Zero Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License"],
    "Zlib": ["zlib License", "The zlib License"],
}

# Long texts, with the marks at which a copy may begin instead of at the top, and those before which it may end.
GNU_ENDS = ["END OF TERMS AND CONDITIONS", "How to Apply These Terms"]
LONG_TEXTS = {
    "Apache-2.0": ([], ["END OF TERMS AND CONDITIONS", "APPENDIX: How to apply"]),
    "GPL-2.0": ([], GNU_ENDS),
    "GPL-3.0": ([], GNU_ENDS),
    "LGPL-2.0": ([], GNU_ENDS),
    "LGPL-2.1": ([], GNU_ENDS),
    "LGPL-3.0": ([], []),
    "MPL-2.0": ([], []),
    "CC0-1.0": (["CC0 1.0 Universal", "Statement of Purpose"], []),
    "CC-BY-4.0": (["Creative Commons Attribution 4.0 International Public License"], ["Creative Commons is not a party"]),
    "CC-BY-SA-4.0": (["Creative Commons Attribution-ShareAlike 4.0 International Public License"], ["Creative Commons is not a party"]),
}
# The publisher's address stands on a line of its own or on the copyright line, which is not compared.
ADDRESS_LINE = " 51 Franklin Street, Fifth Floor, Boston, MA"


def long_text_forms(license_id: str) -> List[str]:
    """The forms in which copies of a long text are found."""
    text = pkgutil.get_data("postpulse.llm", f"license_files/{license_id}.txt").decode("utf-8")
    starts, ends = LONG_TEXTS[license_id]
    forms = [text[a:b] for a, b in product([0, *map(text.index, starts)], [len(text), *map(text.index, ends)])]
    head = text[:1000].split("\n")
    without = "\n".join(line for line in head if not line.startswith(ADDRESS_LINE))
    if len(without) < 1000:
        forms += [without + form[1000:] for form in forms]
    if license_id == "GPL-2.0":  # its older copies call the Lesser licence by its former name
        forms += [form.replace("GNU Lesser", "GNU Library") for form in forms]
    # With each paragraph on one line, copyright lines reach as far as their paragraph.
    return forms + ["\n".join(" ".join(paragraph.split()) for paragraph in re.split(r"\n\s*\n", form)) for form in forms]


# One-line notices: an opening followed by a licence's name.
OPENINGS = [
    "Licensed under", "Released under", "Distributed under", "Available under", "This work is licensed under",
    "This software is licensed under", "This project is licensed under",
]
NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC-BY-4.0": ["CC BY 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC0-1.0": ["CC0 1.0"],
}
