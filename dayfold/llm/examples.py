"""Labelled examples of text that is personal data, or only looks like it.

Every ``9`` stands for any digit and every ``name`` for any made-up name; no
example belongs to a person.  The forms are those in common use, whether or
not a fixed pattern would find them.
"""

from __future__ import annotations

import random

PERSONAL = [
    "(999) 999-9999", "999-999-9999", "999.999.9999", "999 999 9999", "1-999-999-9999", "099 9999 9999", "0999 999999", "0999/999999",
    "09 99 99 99 99", "09.99.99.99.99", "+99 999 9999999", "+1 (999) 999-9999", "+99 (0)99 999999", "0099 99 9999999", "9999 9999 9999 9999",
    "9999-9999-9999-9999", "name.name@name.org", "name99@mail.name.com", "name.name(at)name.org", "name(at)name.com", "name.name[at]name.org",
    "name[at]name.net", "name.name (at) name.org", "name99 (at) name.com", "name.name [at] name.org", "name [at] mail.name.net",
]
OTHER = [
    "2019-09-19", "19.09.2019", "09/19/2019", "2019/09/19", "20190919", "1999-2009", "1989/1999", "9999999", "99999999", "9999999999", "999999999999",
    "9.999.999", "99.999.999", "9 999 999", "99 999 999", "9.9999999", "99.99999999", "978-9-99-999999-9", "9789999999999", "9 9 9 9 9 9 9 9", "9.9.9.9.9.9.9",
    "99-99-99-99-99-99-99-99-99-99-99", "name@name", "name (at) name", "name(at)name", "99@99", "name [at] name", "name@99",
]
_BOTH = ["", "see ", "or ", "and then ", "it was ", "is "]
_BEFORE = {True: ["call ", "phone: ", "tel. ", "contact ", "mail: ", "reach us at "], False: ["on ", "order ", "number ", "total of ", "version ", "between "]}
_NAMES = ["ann", "lee", "kim", "maria", "otto", "river", "stone", "garden", "office", "lampworks", "sunfield", "jo"]


def labelled_texts(fillings: int = 3) -> list[tuple[str, bool, int]]:
    """(text, whether it is personal, number of its form): every form after each of the words, with up to ``fillings`` endings.

    Words that rather announce the other kind come less often, as they do in real text.
    """
    pick = random.Random(7)

    def filled(form: str) -> str:
        while "name" in form:
            form = form.replace("name", pick.choice(_NAMES), 1)
        return "".join(str(pick.randint(0, 9)) if c == "9" else c for c in form)

    ends = ["", " today", ", too"][:fillings]
    return [(before + filled(form) + after, personal, number)
            for personal, forms in ((True, PERSONAL), (False, OTHER)) for number, form in enumerate(forms)
            for words, afters in ((_BOTH + _BEFORE[personal], ends), (_BEFORE[not personal], ends[:1]))
            for before in words for after in afters]
