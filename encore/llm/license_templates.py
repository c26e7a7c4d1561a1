"""Wording of common licences and of the notices that name them, as templates.

``[[words]]`` may be left out, ``{{n}}`` stands for up to n words of any kind (names, list
marks, quoted terms).  Case and punctuation don't count.  Each template begins with words
that must stand.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
{{1}} Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
{{1}} Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution.
"""

_BSD_DISCLAIMER = """
[[This software is provided by {{12}} and any express or implied warranties, including, but not
limited to, the implied warranties of merchantability and fitness for a particular purpose are
disclaimed. In no event shall {{12}} be liable for any direct, indirect, incidental, special,
exemplary, or consequential damages (including, but not limited to, procurement of substitute
goods or services; loss of use, data, or profits; or business interruption) however caused and on
any theory of liability, whether in contract, strict liability, or tort (including negligence or
otherwise) arising in any way out of the use of this software, even if advised of the possibility
of such damage.]]
"""

TEMPLATES = [
    ("mit", "released under [[the terms of]] the MIT License"),
    ("mit", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files {{2}} to deal in the Software without restriction
[[, including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice [[(including the next paragraph)]] shall be
included in all copies or substantial portions of the Software.
[[The Software is provided {{2}}, without warranty of any kind, express or implied, including but
not limited to the warranties of merchantability, fitness for a particular purpose and {{2}}.
In no event shall {{8}} be liable for any claim, damages or other liability, whether in an action
of contract, tort or otherwise, arising from, out of or in connection with the Software or the use
or other dealings in the Software.]]]]
"""),
    ("apache-2", """
licensed under the Apache License, Version 2.0 {{2}} [[; you may not use this file except in
compliance with the License [[. You may obtain a copy of the License at]]]]
"""),
    ("cc-by-nc", "licensed under [[a]] [[the]] [[Creative Commons]] CC BY-NC [[{{1}} 0]] [[{{1}} license]]"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial [[{{2}}]] license"),
    ("cc-by-sa", "licensed under [[a]] [[the]] [[Creative Commons]] CC BY-SA [[{{1}} 0]]"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike [[{{2}}]] license"),
    ("gpl-3", """
under the [[terms of the]] GNU General Public License [[as published by the Free Software
Foundation]] [[, either]] version 3 [[of the License]] [[, or (at your option) any later version]]
"""),
    ("gpl-2", """
under the [[terms of the]] GNU General Public License [[as published by the Free Software
Foundation]] [[; either]] version 2 [[of the License]] [[, or (at your option) any later version]]
"""),
    ("lgpl", """
under the [[terms of the]] GNU Lesser General Public License [[as published by the Free Software
Foundation]] [[; either]] version {{2}} of the License [[, or (at your option) any later version]]
"""),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("bsd", _BSD_CONDITIONS.split("{{1}}")[0]),
    ("bsd-2", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-3", _BSD_CONDITIONS + """
{{1}} Neither the name of {{12}} nor the names of {{4}} contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
""" + _BSD_DISCLAIMER),
    ("isc", """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted [[, provided that the above copyright notice and this permission notice
appear in all copies]]
"""),
]
