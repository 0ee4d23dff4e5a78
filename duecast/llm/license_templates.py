"""Default text templates for detecting common licenses. Callers can supply a more complete list."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Names of the six Creative Commons licenses, and the jurisdiction label of each version.
_CC_LICENSE_NAMES = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CC_JURISDICTIONS = {"3.0": "Unported", "4.0": "International"}

# Maps each SPDX identifier to its common notices, its title or key sentences from its standard text.
TEMPLATES = {
    "AGPL-3.0": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer. Redistributions in binary form must "
        "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer. Redistributions in binary form must "
        "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. Neither the name of the copyright "
        "holder nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission.",
    ],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0.",
        "Boost Software License - Version 1.0 - August 17th, 2003",
    ],
    "BUSL-1.1": [
        "Licensed under the Business Source License 1.1.",
    ],
    **{
        f"CC-{code}-{version}": [
            f"Licensed under CC {code} {version}.",
            f"This work is licensed under a Creative Commons {name} {version} {jurisdiction} License.",
        ]
        for code, name in _CC_LICENSE_NAMES.items()
        for version, jurisdiction in _CC_JURISDICTIONS.items()
    },
    "CC0-1.0": [
        "Dedicated to the public domain under CC0 1.0.",
        "Creative Commons CC0 1.0 Universal",
    ],
    **{
        f"EPL-{version}": [
            f"Eclipse Public License - v {version}",
            "This program and the accompanying materials are made available under the terms of the Eclipse Public "
            f"License {version} which is available at",
        ]
        for version in ("1.0", "2.0")
    },
    **{
        f"GFDL-{version}": [
            f"GNU Free Documentation License Version {version}, {release_date}",
            "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
            f"Documentation License, Version {version} or any later version published by the Free Software Foundation; "
            "with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts.",
        ]
        for version, release_date in (
            ("1.2", "November 2002"),
            ("1.3", "3 November 2008"),
        )
    },
    "GPL-1.0": [
        "GNU GENERAL PUBLIC LICENSE Version 1, February 1989",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 1, or (at your option) any later "
        "version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    **{
        spdx_id: [
            f"Licensed under the GNU {variant} General Public License, version {version}.",
            f"GNU {variant.upper()} GENERAL PUBLIC LICENSE Version {version}, {release_date}",
            "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
            f"{variant} General Public License as published by the Free Software Foundation; either version {version} of "
            "the License, or (at your option) any later version.",
        ]
        for spdx_id, variant, version, release_date in (
            ("LGPL-2.0", "Library", "2", "June 1991"),
            ("LGPL-2.1", "Lesser", "2.1", "February 1999"),
        )
    },
    "LGPL-3.0": [
        "Licensed under the GNU Lesser General Public License, version 3.",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
    ],
    ALL_RIGHTS_RESERVED: [
        "All rights reserved.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ],
    "MPL-1.1": [
        "MOZILLA PUBLIC LICENSE Version 1.1",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not '
        "use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
    ],
}
