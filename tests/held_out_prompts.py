"""Hand-written, held-out prompts for evaluating redaction. All people and addresses are fictional.

Names and addresses are annotated with braces. The model was not tuned on these prompts; keep it that way.
"""

PROMPTS = [
    "Could you draft a reply to {Hannah Whitfield} about her missing grinder?",
    "{Diego Alvarez} asked whether the subscription can be paused.",
    "Please forward the receipt to {Mei Lin} and copy {Tobias Richter}.",
    "The courier left it with a neighbour, Mr. {Abernathy}.",
    "Her new address is {27 Juniper Lane, Portland OR 97205}.",
    "Cancel the order for {Nadia Haddad} at {903 West Maple Drive, Suite 12}.",
    "I talked to {Gregory} this morning and he is still unhappy.",
    "Make a birthday voucher for {Yuki Tanaka}.",
    "Dear {Ingrid}, thank you for your patience.",
    "Prof. {Adeyemi} would like an invoice by Friday.",
    "Send the replacement to {P.O. Box 88, Reno NV 89501}.",
    "Is {Samuel O'Connell}'s account still locked?",
    "The flat is at {Flat 3, 14 Kingsley Road, Leeds LS6 2AB}.",
    "Remind {Chloe Dubois} that her training starts in March.",
    "We hired {Rajesh K. Nair} as the weekend barista.",
    "Thanks,\n{Marta Kowalska}",
    "please refund {liam murphy} today",
    "Our landlord {Peter van Dijk} has raised the rent.",
    "Put {Amara} and {Jonas} on the early shift.",
    "She moved to {5 rose court} last year.",
    "Explain the difference between washed and natural processing.",
    "Rewrite this paragraph so that it sounds friendlier.",
    "Which grinder settings work best for a light roast?",
    "Convert the spreadsheet to JSON and validate every column.",
    "List three reasons why sales dropped in February.",
    "Our beans come from Ethiopia and Colombia.",
    "The Wi-Fi keeps dropping near the window seats.",
    "Suggest a polite answer to an angry review.",
    "How do I export a chart from Excel?",
    "Order 40 cartons of oat milk and 6 boxes of lids.",
]
