"""Hand-written, held-out letters for evaluating field extraction. All people and events are fictional.

Values are annotated as ``{field:value}`` using the short names in ``FIELDS``, and dates are followed by
their ISO form. The model was not tuned on these letters; keep it that way.
"""

FIELDS = {
    "id": "machine_id",
    "model": "machine_model",
    "code": "fault_code",
    "issue": "issue_description",
    "at": "location_name",
    "by": "contact_name",
    "on": "report_date",
}
LETTERS = [
    "Since {on:2 May 2025|2025-05-02} our {model:Kaldrix K40} ({id:ESM-0000210}) throws {code:HT-52}. "
    "{issue:The coffee is barely warm.} Thanks, {by:Ingrid Solberg}",
    "{id:ESM-0000031} went down with {code:GR-14} this morning. {issue:The burrs jam on every dose.} "
    "ESM-0000032 is running well. I am {by:Tomas Weller} from {at:Osperry Cross 9}.",
    "We need an engineer at {at:Larkfen Quay} urgently. {issue:Steam leaks from the wand.} "
    "The asset label says {id:ESM-0000144} and the screen says {code:SV-45}.",
    "Hello team, the machine serviced last month, {id:ESM-0000077}, now reports {code:PR-24}. "
    "{issue:The relief valve pops all day.} Kind regards, {by:Noor Haddad}",
    "The old DP-70 problem never came back, but {id:ESM-0000012} has started to show {code:NW-90}. "
    "{issue:It cannot reach the network.}",
    "On {on:2025-11-14|2025-11-14} the {model:Brevonna Pavane} at {at:Thistlow Yard 5} stopped. "
    "{issue:No water comes out of the group head.} Signed {by:K. Adeyemi}",
    "Your technician Pavel Novak knows the shop. {issue:The foam collapses at once.} "
    "Code {code:ML-61} on {id:ESM-0000250}. Best, {by:Rosa Lindqvist}",
    "{issue:The pump is very loud.} It is unit {id:ESM-0000101}, installed on 3 June 2021. "
    "It started on {on:December 28|2025-12-28}.",
    "our {model:quillmatic q5} {id:esm-0000066} displays {code:wf-36}. {issue:it keeps pouring and floods the cup.} "
    "thanks, {by:lena brandt}",
    "{by:Marco Bianchi} here, shift lead at {at:Juniby Wharf 12}. {issue:The touch screen freezes at start.} "
    "Error {code:DP-76}, machine {id:ESM-0000199}.",
    "Unlike ESM-0000008, which works fine, {id:ESM-0000009} gives {code:PR-28}. {issue:The pump rattles.}",
    "Good afternoon,\n{issue:Doses vary from cup to cup.}\nWe noticed it on {on:10/7/2025|2025-10-07}; "
    "the last service was on 2/1/2025.\nYours sincerely,\n{by:Hannah de Vries}",
    "Could you come and fix {id:ESM-0000280}? {issue:The milk tube smells sour.} It is our {model:Brevonna Ondel 3}.",
    "Just a note to say that the new cups arrived. Thanks, {by:Oskar Lind}",
    "Fault {code:HT-55} is back on {id:ESM-0000005} as of {on:Aug 9, 2025|2025-08-09}. "
    "{issue:The side panel burns our hands.} Contact {by:Yusuf Demir} at {at:Dunnock Commons 12}.",
    "GR-17 was fixed last year. Today {id:ESM-0000150} flashed {code:SV-41} instead. "
    "{issue:The wand does not purge.}",
]
