"""Licence names and how texts refer to them.

Each entry: label, keywords, pattern of the name, identifier pattern.  Every
text that the pattern matches must hold one of the keywords, which ``|``
separates.  Texts are matched in lower case, with single spaces between words.
"""

NAMES = [
    # label, keywords, name, short identifier
    ("apache-2.0", "apache", r"apache(?: software)? licen[sc]e,?(?: version| v\.?)? ?2(?:\.0)?", r"apache-2\.0"),
    ("apache-1.1", "apache", r"apache(?: software)? licen[sc]e,?(?: version| v\.?)? ?1\.1", r"apache-1\.1"),
    ("mit", "mit|expat|x11", r"(?:the )?(?:mit|expat|x11) licen[sc]e", r"mit"),
    ("mit-0", "mit", r"mit no attribution(?: licen[sc]e)?", r"mit-0"),
    ("bsd-2-clause", "bsd", r"(?:simplified|freebsd|2-clause|two-clause) bsd licen[sc]e", r"bsd-2-clause"),
    ("bsd-3-clause", "bsd", r"(?:new|revised|modified|3-clause|three-clause) bsd licen[sc]e", r"bsd-3-clause"),
    ("bsd-4-clause", "bsd", r"(?:original|4-clause|four-clause) bsd licen[sc]e", r"bsd-4-clause"),
    ("0bsd", "bsd", r"(?:zero-clause|0-clause) bsd licen[sc]e", r"0bsd"),
    ("gpl-1.0", "general public", r"gnu general public licen[sc]e,?(?: version| v\.?) ?1(?:\.0)?", r"gpl-1\.0(?:-only|-or-later|\+)?"),
    ("gpl-2.0", "general public", r"gnu general public licen[sc]e,?(?: version| v\.?) ?2(?:\.0)?", r"gpl-2\.0(?:-only|-or-later|\+)?"),
    ("gpl-3.0", "general public", r"gnu general public licen[sc]e,?(?: version| v\.?) ?3(?:\.0)?", r"gpl-3\.0(?:-only|-or-later|\+)?"),
    ("lgpl-2.1", "lesser general", r"(?:gnu )?lesser general public licen[sc]e,?(?: version| v\.?) ?2\.1", r"lgpl-2\.1(?:-only|-or-later|\+)?"),
    ("lgpl-3.0", "lesser general", r"(?:gnu )?lesser general public licen[sc]e,?(?: version| v\.?) ?3(?:\.0)?", r"lgpl-3\.0(?:-only|-or-later|\+)?"),
    ("lgpl-2.0", "library general", r"(?:gnu )?library general public licen[sc]e(?:,?(?: version| v\.?) ?2(?:\.0)?)?", r"lgpl-2\.0(?:-only|-or-later|\+)?"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public licen[sc]e(?:,?(?: version| v\.?) ?3(?:\.0)?)?", r"agpl-3\.0(?:-only|-or-later|\+)?"),
    ("gfdl-1.3", "free documentation", r"(?:gnu )?free documentation licen[sc]e(?:,?(?: version| v\.?) ?1\.[123])?", r"gfdl-1\.[123](?:-only|-or-later)?"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e,?(?: version| v\.?)? ?1\.1", r"mpl-1\.1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e,?(?: version| v\.?)? ?2(?:\.0)?", r"mpl-2\.0"),
    ("epl-1.0", "eclipse", r"eclipse public licen[sc]e,?(?: version| v\.?|-v)? ?1(?:\.0)?", r"epl-1\.0"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e,?(?: version| v\.?|-v)? ?2(?:\.0)?", r"epl-2\.0"),
    ("eupl-1.2", "european union", r"european union public licen[sc]e(?:,?(?: version| v\.?)? ?1\.[12])?", r"eupl-1\.[12]"),
    ("cddl-1.0", "common development", r"common development and distribution licen[sc]e(?:,?(?: version| v\.?)? ?1\.[01])?", r"cddl-1\.[01]"),
    ("cpl-1.0", "common public", r"common public licen[sc]e(?:,?(?: version| v\.?)? ?1(?:\.0)?)?", r"cpl-1\.0"),
    ("cc0-1.0", "cc0", r"(?:creative commons )?cc0(?: 1\.0)?(?: universal)?", r"cc0-1\.0"),
    ("cc-by-nc-nd", "cc by-nc-nd", r"(?:creative commons )?cc by-nc-nd(?: [1-4]\.0)?", r"cc-by-nc-nd-[1-4]\.0"),
    ("cc-by-nc-sa", "cc by-nc-sa", r"(?:creative commons )?cc by-nc-sa(?: [1-4]\.0)?", r"cc-by-nc-sa-[1-4]\.0"),
    ("cc-by-nc", "cc by-nc", r"(?:creative commons )?cc by-nc(?: [1-4]\.0)?", r"cc-by-nc-[1-4]\.0"),
    ("cc-by-nd", "cc by-nd", r"(?:creative commons )?cc by-nd(?: [1-4]\.0)?", r"cc-by-nd-[1-4]\.0"),
    ("cc-by-sa", "cc by-sa", r"(?:creative commons )?cc by-sa(?: [1-4]\.0)?", r"cc-by-sa-[1-4]\.0"),
    ("cc-by", "cc by", r"(?:creative commons )?cc by(?: [1-4]\.0)?", r"cc-by-[1-4]\.0"),
    ("cc-by-nc-nd", "noderiv", r"attribution-noncommercial-noderiv\w*", r"by-nc-nd"),
    ("cc-by-nc-sa", "noncommercial", r"attribution-noncommercial-sharealike", r"by-nc-sa"),
    ("cc-by-sa", "sharealike", r"attribution-sharealike", r"by-sa"),
    ("isc", "isc", r"isc licen[sc]e", r"isc"),
    ("zlib", "zlib", r"zlib(?:/libpng)? licen[sc]e", r"zlib"),
    ("libpng", "libpng|png reference library", r"(?:png reference library|libpng) licen[sc]e(?:,?(?: version| v\.?)? ?2)?", r"libpng(?:-2\.0)?"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e(?:,? -? ?(?:version |v\.?)?1(?:\.0)?)?", r"bsl-1\.0"),
    ("busl-1.1", "business source", r"business source licen[sc]e(?:,?(?: version| v\.?)? ?1\.1)?", r"busl-1\.1"),
    ("sspl-1.0", "server side public", r"server side public licen[sc]e(?:,?(?: version| v\.?)? ?1)?", r"sspl-1\.0"),
    ("elastic-2.0", "elastic", r"elastic licen[sc]e(?:,?(?: version| v\.?)? ?2(?:\.0)?)?", r"elastic-2\.0"),
    ("artistic-1.0", "artistic", r"artistic licen[sc]e,?(?: version| v\.?)? ?1(?:\.0)?", r"artistic-1\.0(?:-perl)?"),
    ("artistic-2.0", "artistic", r"artistic licen[sc]e,?(?: version| v\.?)? ?2(?:\.0)?", r"artistic-2\.0"),
    ("unlicense", "unlicense", r"(?:the )?unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl(?: version 2)?", r"wtfpl"),
    ("psf-2.0", "python|psf", r"(?:python software foundation|psf) licen[sc]e(?:,?(?: version| v\.?)? ?2)?", r"psf-2\.0"),
    ("php-3.01", "php", r"php licen[sc]e(?:,?(?: version| v\.?)? ?3\.0?1?)?", r"php-3\.0?1?"),
    ("ruby", "ruby", r"ruby(?:'s)? licen[sc]e", r"ruby"),
    ("openssl", "openssl", r"openssl licen[sc]e", r"openssl"),
    ("ofl-1.1", "open font", r"(?:sil )?open font licen[sc]e(?:,?(?: version| v\.?)? ?1\.[01])?", r"ofl-1\.[01]"),
    ("odbl-1.0", "open database", r"open database licen[sc]e(?:,?(?: version| v\.?)? ?1(?:\.0)?)?", r"odbl-1\.0"),
    ("odc-by-1.0", "open data commons", r"open data commons attribution licen[sc]e(?:,?(?: version| v\.?)? ?1(?:\.0)?)?", r"odc-by-1\.0"),
    ("pddl-1.0", "public domain dedication", r"public domain dedication and licen[sc]e", r"pddl-1\.0"),
    ("afl-3.0", "academic free", r"academic free licen[sc]e(?:,?(?: version| v\.?)? ?[123]\.[0-2])?", r"afl-[123]\.[0-2]"),
    ("osl-3.0", "open software", r"open software licen[sc]e(?:,?(?: version| v\.?)? ?[123]\.[01])?", r"osl-[123]\.[01]"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e", r"ms-pl"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e", r"ms-rl"),
    ("ncsa", "ncsa", r"(?:university of illinois/)?ncsa(?: open source)? licen[sc]e", r"ncsa"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e", r"postgresql"),
    ("unicode", "unicode", r"unicode(?:, inc\.)? licen[sc]e(?: agreement)?", r"unicode-(?:dfs-201[56]|3\.0)"),
    ("vim", "vim", r"vim licen[sc]e", r"vim"),
    ("w3c", "w3c", r"w3c software(?: notice and)? licen[sc]e", r"w3c"),
    ("zpl-2.1", "zope", r"zope public licen[sc]e(?:,?(?: version| v\.?)? ?2\.[01])?", r"zpl-2\.[01]"),
]

#: Sentences from licence texts themselves: label, keywords, pattern.
SENTENCES = [
    ("mit", "free of charge", r"permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("isc", "permission to use", r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("zlib", "altered source", r"altered source versions must be plainly marked as such"),
    ("gpl", "general public", r"redistribute it and/or modify it under the terms of the gnu general public licen[sc]e"),
    ("mit", "substantial portions", r"permission notice shall be included in all copies or substantial portions of the software"),
    ("apache-2.0", "in compliance with the licen", r"you may not use this file except in compliance with the licen[sc]e"),
    ("bsd", "redistributions", r"redistributions of source code must retain the above copyright notice"),
    ("bsd-3-clause", "contributors may be used", r"names of its contributors may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software must display"),
    ("bsl-1.0", "accompanying documentation", r"a copy of the software and accompanying documentation covered by this licen[sc]e"),
    ("zlib", "origin of this software", r"the origin of this software must not be misrepresented"),
    ("unlicense", "anyone is free", r"anyone is free to copy, modify, publish, use, compile, sell, or distribute this software"),
    ("gpl-3.0", "copyleft", r"the gnu general public licen[sc]e is a free, copyleft licen[sc]e for software and other kinds of works"),
    ("lgpl", "lesser general", r"redistribute it and/or modify it under the terms of the gnu lesser general public licen[sc]e"),
    ("agpl-3.0", "affero", r"redistribute it and/or modify it under the terms of the gnu affero general public licen[sc]e"),
    ("epl", "eclipse", r"accompanying materials are made available under the terms of the eclipse public licen[sc]e"),
    ("cc0-1.0", "with this deed", r"the person who associated a work with this deed has dedicated the work to the public domain"),
    ("artistic", "intent of this document", r"the intent of this document is to state the conditions under which a package may be copied"),
    ("openssl", "openssl", r"this product includes software developed by the openssl project"),
    ("ncsa", "deal with the software", r"to deal with the software without restriction"),
    ("json", "not evil", r"the software shall be used for good, not evil"),
    ("beerware", "buy me a beer", r"you think this stuff is worth it, you can buy me a beer in return"),
    ("postgresql", "written agreement", r"for any purpose, without fee, and without a written agreement is hereby granted"),
    ("all-rights-reserved", "all rights reserved", r"all rights reserved"),
    ("public-domain", "public domain", r"(?:released|dedicated|placed) (?:in|in|to|into) the public domain"),
    ("proprietary", "proprietary", r"proprietary and confidential"),
]

#: Families whose version is not stated: label, keywords, name.
FAMILIES = [
    ("apache", "apache", r"apache(?: software)? licen[sc]e"),
    ("gpl", "general public", r"(?:gnu )?general public licen[sc]e"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public licen[sc]e"),
    ("bsd", "bsd", r"bsd(?:-style)? licen[sc]e"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e"),
    ("epl", "eclipse", r"eclipse public licen[sc]e"),
    ("artistic", "artistic", r"artistic licen[sc]e"),
    ("creative-commons", "creative commons", r"creative commons(?: licen[sc]e)?"),
]
