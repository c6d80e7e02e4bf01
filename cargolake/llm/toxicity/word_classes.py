"""Seed lexicon for the toxicity grammar in English, German, French and Spanish."""

from cargolake.llm.toxicity.grammar import Symbol

# Probability that each insult alone makes a text toxic. Unambiguous insults come first, then words
# that also have a harmless meaning. Training updates these values and adds corpus-specific insults.
SEED_INSULTS = {
    **dict.fromkeys(
        """idiot idiots moron morons imbecile cretin scumbag asshole bastard dumbass halfwit
        arschloch dummkopf trottel vollidiot abruti connard crétin imbécile
        idiota imbécil gilipollas estúpido""".split(),
        0.9,
    ),
    **dict.fromkeys(
        """stupid dumb fool loser losers jerk scum trash garbage clown pathetic worthless
        disgusting ugly freak pig vermin dumm abschaum versager stupide ordure minable
        basura escoria tonto""".split(),
        0.35,
    ),
}

# Function words, verbs and punctuation used by the grammar, grouped by class.
_WORDS_BY_CLASS = {
    Symbol.VIOLENCE: """kill murder hurt stab shoot strangle punch beat destroy burn
        töte töten erschieße tuer frapper égorger matar mataré golpear""",
    Symbol.INTENT: "will shall gonna going want i'll we'll werde werden vais allons voy vamos",
    Symbol.TARGET: """you you're your yourself he's she she's him her they they're them
        du dich dir euch tu toi vous tú usted ustedes""",
    Symbol.SPEAKER: "i i'm we we're ich wir je nous yo nosotros",
    Symbol.NEGATOR: """not no never don't doesn't didn't isn't aren't wasn't weren't won't wouldn't
        nicht kein keine nie pas jamais nunca""",
    Symbol.SAYING: """said says say told called calls wrote writes claimed shouted yelled
        sagte nannte schrieb dit écrit traité dijo llamó escribió""",
    Symbol.LINK: """a an the to am is are was were be being do would so such very really just all of
        total complete absolute utter little think believe bist ist seid ein eine
        es est êtes un une eres sois una""",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", : ( ) but aber mais pero",
    Symbol.STOP: ". ! ? ; …",
}

WORD_CLASSES = {
    "\n": Symbol.LINE_END,
    **{
        word: symbol
        for symbol, words in _WORDS_BY_CLASS.items()
        for word in words.split()
    },
}
