"""Phrases and notices by which public licences are recognised."""

#: Phrase and the label it stands for.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met"""
_BSD_2 = _BSD + """: Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
    and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_3 = _BSD_2 + """ Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission."""
_GNU = """ is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published
    by the Free Software Foundation"""
_VERSION = ", either version {} of the License, or (at your option) any later version."
_CC = "This work is licensed under a Creative Commons {} 4.0 International License"

#: Notices as the licences word them, without names and years. Those of a version or variant stand beside the words they share.
NOTICES = {
    "mit-text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions""",
    "isc-text": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
    "bsd-text": _BSD,
    "bsd-2-clause-text": _BSD_2,
    "bsd-3-clause-text": _BSD_3,
    "apache-2.0-text": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "gpl-text": "This program" + _GNU.format("General"),
    "gpl-2.0-text": "This program" + _GNU.format("General") + _VERSION.format("2"),
    "gpl-3.0-text": "This program" + _GNU.format("General") + _VERSION.format("3"),
    "agpl-3.0-text": "This program" + _GNU.format("Affero General") + _VERSION.format("3"),
    "lgpl-text": "This library" + _GNU.format("Lesser General"),
    "lgpl-2.1-text": "This library" + _GNU.format("Lesser General") + _VERSION.format("2.1"),
    "lgpl-3.0-text": "This library" + _GNU.format("Lesser General") + _VERSION.format("3"),
    "mpl-2.0-text": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
    "unlicense-text": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software""",
    "boost-1.0-text": """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
        software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute,
        execute, and transmit the Software, and to prepare derivative works of the Software""",
    "zlib-text": """Permission is granted to anyone to use this software for any purpose, including commercial applications, and
        to alter it and redistribute it freely, subject to the following restrictions""",
    "cc-by-text": _CC.format("Attribution"),
    "cc-by-sa-text": _CC.format("Attribution-ShareAlike"),
    "cc-by-nc-text": _CC.format("Attribution-NonCommercial"),
    "cc-by-nd-text": _CC.format("Attribution-NoDerivatives"),
    "cc-by-nc-sa-text": _CC.format("Attribution-NonCommercial-ShareAlike"),
    "cc-by-nc-nd-text": _CC.format("Attribution-NonCommercial-NoDerivatives"),
}
