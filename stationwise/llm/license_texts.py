"""Notices that declare the licence of a text or program."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    """A licence's SPDX identifier, where there is one, and a text that declares it.

    ``telling`` are words without which it would be another licence of the same
    family. A text without a ``name`` looks like a notice but is none.
    """

    name: str | None
    text: str
    telling: str = ""


_FREE_SOFTWARE = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
                  "Public License as published by the Free Software Foundation")
_LATER = ", either version {} of the License, or (at your option) any later version."
# Families with the word that marks them, and identifiers of their versions with the number that texts give.
_GNU = (("GPL", "", {"2.0": "2", "3.0": "3"}), ("AGPL", "Affero ", {"3.0": "3"}), ("LGPL", "Lesser ", {"2.1": "2.1", "3.0": "3"}))
_BINARY_FORMS = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                 "the following conditions are met:")
_TWO_CLAUSES = (_BINARY_FORMS + " 1. Redistributions of source code must retain the above copyright notice, this list of conditions "
                "and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list "
                "of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction')

NOTICES = (
    Notice("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    Notice("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                         "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
           "2.0"),
    Notice("MIT", "Released under the MIT License."),
    Notice("MIT", _MIT),
    Notice("MIT", _MIT + ", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or "
                  "sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
                  "conditions: The above copyright notice and this permission notice shall be included in all copies or substantial "
                  "portions of the Software."),
    Notice("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                      'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, '
                      "execute, and transmit the Software, and to prepare derivative works of the Software"),
    Notice("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                  "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    Notice("BSD", _BINARY_FORMS),
    Notice("BSD-2-Clause", _TWO_CLAUSES),
    Notice("BSD-3-Clause", _TWO_CLAUSES + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
                           "endorse or promote products derived from this software without specific prior written permission.", "endorse"),
    Notice("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter "
                   "it and redistribute it freely, subject to the following restrictions:"),
    *(Notice(f"{name}-{version}", f"This work is licensed under the GNU {kind}General Public License, version {number}.", kind + number)
      for name, kind, versions in _GNU for version, number in versions.items()),
    *(Notice(name, _FREE_SOFTWARE.format(kind), kind) for name, kind, _ in _GNU),
    *(Notice(f"{name}-{version}-or-later", (_FREE_SOFTWARE + _LATER).format(kind, number), kind + number)
      for name, kind, versions in _GNU for version, number in versions.items()),
    Notice("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "2.0"),
    Notice("MPL-1.1", 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use '
                      "this file except in compliance with the License.", "Mozilla 1.1"),
    Notice("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
           "2.0"),
    *(Notice(f"CC-{short}-4.0", text, telling) for short, long in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
      for text, telling in ((f"This work is licensed under a Creative Commons {long} 4.0 International License.", f"{long} 4.0"),
                            (f"Licensed under CC {short} 4.0.", short))),
    Notice("CC0-1.0", "To the extent possible under law, the author has dedicated all copyright and related and neighboring rights to "
                      "this software to the public domain worldwide."),
    Notice("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
                        "use, compile, sell, or distribute this software"),
    Notice("all-rights-reserved", "All rights reserved."),
    Notice(None, "Not all rights reserved."),
)
