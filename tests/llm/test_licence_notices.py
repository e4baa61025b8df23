"""Licences are found in their usual notices, plain and in comment blocks."""

import pytest

from rentalmart.llm import licences

GNU = """This {what} is free software{stop} you can redistribute it and/or modify
it under the terms of the GNU {name} Public License as published by
the Free Software Foundation{comma} {version}

This {what} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {name} Public License for more details."""
BSD_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""


def _gnu(name, version, later, what="program", stop=":", comma=","):
    text = f"either version {version} of the License, or\n(at your option) any later version."
    return GNU.format(name=name, what=what, stop=stop, comma=comma,
                      version=text if later else f"version {version} of the License.")


NOTICES = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""),
    ("MIT", "Released under the MIT License."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
    ("BSD-2-Clause", BSD_2),
    ("BSD-2-Clause", "All rights reserved.\n\n" + BSD_2),
    ("BSD-3-Clause", BSD_2 + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""),
    ("BSD-3-Clause", "All rights reserved.\n\n" + BSD_2 + """
3. Neither the name of Example Inc. nor the names of its contributors may be
   used to endorse or promote products derived from this software without
   specific prior written permission."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0-or-later", _gnu("General", "2", True, stop=";", comma=";")),
    ("GPL-2.0-only", _gnu("General", "2", False, stop=";", comma=";")),
    ("GPL-3.0-or-later", _gnu("General", "3", True)),
    ("GPL-3.0-or-later", _gnu("General", "3", True).replace("This program is free", "Example Tool is free")),
    ("GPL-3.0-only", _gnu("General", "3", False)),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-2.0-or-later", _gnu("Library General", "2", True, "library", ";", ";")),
    ("LGPL-2.0-only", _gnu("Library General", "2", False, "library", ";", ";")),
    ("LGPL-2.1-or-later", _gnu("Lesser General", "2.1", True, "library", ";", ";")),
    ("LGPL-2.1-only", _gnu("Lesser General", "2.1", False, "library", ";", ";")),
    ("LGPL-3.0-or-later", _gnu("Lesser General", "3", True)),
    ("LGPL-3.0-only", _gnu("Lesser General", "3", False)),
    ("AGPL-3.0-or-later", _gnu("Affero General", "3", True)),
    ("AGPL-3.0-only", _gnu("Affero General", "3", False)),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons\nAttribution 4.0 International License."),
    ("CC0-1.0", """To the extent possible under law, the author has waived all copyright
and related or neighboring rights to this work."""),
    ("all-rights-reserved", "All rights reserved."),
    ("MIT", "All rights reserved.\n\nReleased under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-2.0-or-later", "SPDX-License-Identifier: GPL-2.0+ WITH Classpath-exception-2.0"),
    ("LGPL-2.1-only", "SPDX-License-Identifier: LGPL-2.1"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "This project is licensed under the MIT license - see the LICENSE file for details."),
    ("MIT", "This project is licensed under the terms of the\nMIT license, see [LICENSE.md](LICENSE.md)."),
    ("Apache-2.0", "The example library is released under the Apache 2.0 license."),
    ("BSD-3-Clause", "Distributed under the 3-clause BSD license. See LICENSE for more information."),
    ("GPL-3.0-only", "This tool is licensed under GPLv3."),
    ("ISC", """Permission to use, copy, modify, and distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
    ("GPL-3.0-only", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n"
                     "Everyone is permitted to copy and distribute verbatim copies of this license document.\n\n"
                     + _gnu("General", "3", True).replace("This program is free", "<name of program> is free")),
    ("GPL-2.0-only", "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991"),
    ("Apache-2.0", "                                 Apache License\n                           Version 2.0, January 2004"),
]


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// ", "-- "])
def test_notices(mark):
    for licence, notice in NOTICES:
        text = f"Copyright (c) 2020 Example Authors\n\n{notice}\n\nimport this"
        block = "\n".join((mark + line).rstrip() for line in text.split("\n"))
        for shown in (block, block.replace(f"\n{mark.rstrip()}\n", "\n", 1)):
            assert licences.match_rules(licences.sentence_ids(shown)) == [licence], shown


def test_several_licences_and_ordinary_text():
    def found(text):
        return licences.match_rules(licences.sentence_ids(text))
    assert found("/* SPDX-License-Identifier: (MIT OR Apache-2.0) */\nint x;") == ["MIT", "Apache-2.0"]
    assert found("SPDX-License-Identifier: Example-1.0") == []
    assert found("He was licensed under no name. The fish is available under the bridge; see the MIT press.") == []


def test_every_licence_has_a_notice():
    assert {licence for licence, _ in licences.RULES} == {licence for licence, _ in NOTICES}
