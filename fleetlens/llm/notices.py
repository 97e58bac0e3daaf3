"""How licences are announced: the usual wordings by licence.

Words in braces stand for a name that each holder or work fills in. Whole
notices come with a shorter wording where that already tells the licence.
"""

from __future__ import annotations

# Version and kind of the GNU licences, by SPDX identifier without "only" or "or later".
_GNU = {
    "AGPL-3.0": ("Affero General", "3"), "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"), "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-SA": "Attribution-ShareAlike",
}


def _gnu(kind: str, version: str) -> list[str]:
    name = f"GNU {kind} Public License"
    granted = "you can redistribute it and/or modify it under the terms of the"
    header = f"{granted} {name} as published by the Free Software Foundation, either version {version} of the License"
    return [
        f"This work is licensed under the {name}, version {version}",
        f"Licensed under the {name}, version {version}",
        *_named(f"{name} v{version}"),
        f"{name} v{version}",
        f"{name}, version {version}",
        header,
        f"{{This program}} is free software: {header}, or (at your option) any later version. {{This program}} is distributed in the hope that it will be"
        " useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
        f" See the {name} for more details.",
        f"{granted} {name} version {version} as published by the Free Software Foundation",
    ]


def _creative_commons(short: str, name: str, version: str, region: str) -> list[str]:
    named = f"licensed under a Creative Commons {name} {version} {region} License"
    return [f"Licensed under CC {short} {version}", named, f"This work is {named}"]


def _named(name: str) -> list[str]:
    return [f"{granted} under the {name}" for granted in ("Released", "Licensed", "Distributed", "Available")]


_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
_BSD_COPIES = (
    " Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer"
    " in the documentation and/or other materials provided with the distribution."
)
_BSD_ADVERTISING = (
    " All advertising materials mentioning features or use of this software must display the following acknowledgement:"
    " This product includes software developed by {the organization}."
)
_BSD_ENDORSEMENT = (
    " Neither the name of {the copyright holder} nor the names of its contributors may be used to endorse or promote products"
    " derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    " THIS SOFTWARE IS PROVIDED BY {THE COPYRIGHT HOLDERS AND CONTRIBUTORS} \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT"
    " LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL"
    " {THE COPYRIGHT HOLDER OR CONTRIBUTORS} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES"
    " (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)"
    " HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)"
    " ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    " (the \"Software\"), to deal in the Software without restriction"
)
_MIT_RIGHTS = (
    ", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,"
    " and to permit persons to whom the Software is furnished to do so"
)
_MIT_CONDITION = (
    ", subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies"
    " or substantial portions of the Software."
)
_MIT_DISCLAIMER = (
    " THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF"
    " MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {THE AUTHORS OR COPYRIGHT HOLDERS} BE LIABLE"
    " FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION"
    " WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = (
    " THE SOFTWARE IS PROVIDED \"AS IS\" AND {THE AUTHOR} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES"
    " OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {THE AUTHOR} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR"
    " ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS"
    " ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
_APACHE = "Licensed under the Apache License, Version 2.0"
_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
_EPL = "{This program and the accompanying materials} are made available under the terms of the Eclipse Public License"
_UNLICENSE = "This is free and unencumbered software released into the public domain."

NOTICES: dict[str, list[str]] = {
    "0BSD": [f"{_ISC}.{_ISC_DISCLAIMER}"],
    "Apache-2.0": [
        *_named("Apache License 2.0"),
        _APACHE,
        f"{_APACHE} (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the"
        " License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License"
        " for the specific language governing permissions and limitations under the License.",
    ],
    "BSD-2-Clause": [*_named("BSD 2-Clause License"), _BSD + _BSD_COPIES + _BSD_DISCLAIMER],
    "BSD-3-Clause": [
        *_named("BSD 3-Clause License"), _BSD + _BSD_COPIES + _BSD_ENDORSEMENT, _BSD + _BSD_COPIES + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    ],
    "BSD-4-Clause": [_BSD + _BSD_COPIES + _BSD_ADVERTISING + _BSD_ENDORSEMENT + _BSD_DISCLAIMER],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0", *_named("Boost Software License, Version 1.0")],
    "CC0-1.0": [
        *_named("CC0 1.0 Universal License"), "Licensed under CC0 1.0", "CC0 1.0 Universal",
        "waived all copyright and related or neighboring rights to",
    ],
    "EPL-1.0": [f"{_EPL} v1.0", *_named("Eclipse Public License 1.0")],
    "EPL-2.0": [f"{_EPL} 2.0", *_named("Eclipse Public License 2.0")],
    "ISC": [*_named("ISC License"), _ISC + _ISC_CONDITION, _ISC + _ISC_CONDITION + _ISC_DISCLAIMER],
    # All BSD licences open like this, so without its clauses a notice does not tell which one it is.
    "LicenseRef-BSD": [_BSD],
    "MIT": [*_named("MIT License"), "The MIT License (MIT)", _MIT, _MIT + _MIT_RIGHTS + _MIT_CONDITION + _MIT_DISCLAIMER],
    "MIT-0": [f"{_MIT}{_MIT_RIGHTS}.{_MIT_DISCLAIMER}"],
    "MPL-2.0": [
        _MPL, f"{_MPL}. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        *_named("Mozilla Public License 2.0"),
    ],
    "Unlicense": [
        *_named("Unlicense"), _UNLICENSE,
        f"{_UNLICENSE} Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a"
        " compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute"
        " it freely, subject to the following restrictions: The origin of this software must not be misrepresented; you must not claim that you"
        " wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated"
        " but is not required. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original"
        " software. This notice may not be removed or altered from any source distribution.",
        *_named("zlib License"),
    ],
    **{licence: _gnu(*named) for licence, named in _GNU.items()},
    **{
        f"CC-{short}-{version}": _creative_commons(short, name, version, region)
        for short, name in _CREATIVE_COMMONS.items() for version, region in (("3.0", "Unported"), ("4.0", "International"))
    },
}
# Words that tell licences apart, also as parts of a word with hyphens.
NAMES = frozenset(
    "affero agpl alike apache artistic attribution boost bsd cc cc0 commercial commons derivatives documentation eclipse gnu gpl isc lesser"
    " lgpl library mit mozilla nc nd noncommercial noderivatives noderivs sa sharealike unlicense zlib".split()
)
