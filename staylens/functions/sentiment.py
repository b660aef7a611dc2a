"""Opinion words of reviews in several languages, and whether something denies them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English, German, French, Spanish, Italian and Portuguese words of praise.
PRAISE = (
    "amazing beautiful best bright charming clean comfortable comfy convenient cozy delightful enjoyed excellent fantastic friendly good great happy "
    "helpful incredible lovely loved nice perfect pleasant quiet recommend recommended spacious spotless stylish superb welcoming wonderful "
    "bequem empfehlen empfehlenswert freundlich gemütlich gut hervorragend ruhig sauber schön schöne schönes super toll wunderbar "
    "agréable beau belle bien bon bonne calme charmant confortable excellente génial magnifique parfait parfaite propre recommande "
    "agradable bonito bonita bueno buena cómodo cómoda encantador encantó excelente genial limpio limpia maravilloso perfecto perfecta recomiendo tranquilo "
    "bella bello buono comoda comodo consigliato consiglio gentile ottima ottimo perfetta perfetto pulita pulito tranquilla "
    "adorei adorável boa bom confortável limpo maravilhoso ótimo ótima perfeito recomendo"
).split()
# The same languages' words of complaint.
COMPLAINT = (
    "awful awkward bad broken bugs cold cramped dirty disappointed disappointing disgusting dusty filthy horrible loud mold mouldy noisy overpriced poor rude "
    "smelled smelly stained terrible tiny uncomfortable unfriendly unpleasant unsafe worst "
    "dreckig enttäuscht enttäuschend furchtbar kaputt laut schlecht schlechte schmutzig unbequem unfreundlich "
    "bruyant décevant déçu horrible inconfortable mal mauvais mauvaise sale "
    "decepcionante horrible incómodo mala malo roto ruidosa ruidoso sucia sucio "
    "deludente pessimo rotto rumorosa rumoroso scomodo sporca sporco "
    "barulhento desconfortável péssimo ruim sujo suja"
).split()
# Words that turn an opinion word soon after them around.
DENIAL = (
    "not no never without hardly cannot isn't wasn't aren't weren't don't doesn't didn't can't couldn't wouldn't won't nothing "
    "nicht kein keine keinen nie ohne pas jamais sans aucun aucune nunca sin nada non mai senza não sem"
).split()
REACH = 3  # how many words after a denial it turns around
DENIED = "not "  # stands before a word that is denied
# A denial does not reach past the end of a clause: punctuation, or a word for "but".
BUT = r"(?:but|however|aber|mais|pero|però|ma|mas)(?!\p{L})"
# A word, in the group, or the end of a clause.
WORD = rf"[.!?;:,()\n]+|(?<!\p{{L}}){BUT}|(\p{{L}}+(?:'(?!{BUT})\p{{L}}+)?)"


def opinions(text: Column) -> Column:
    """The words of ``text`` in order, in lower case; those that are denied follow ``DENIED``, as in ``not clean``."""
    found = F.regexp_extract_all(F.replace(F.lower(text), F.lit("’"), F.lit("'")), F.lit(WORD), 1)  # a clause end is ""

    def marked(words: Column) -> Column:
        def mark(word: Column, at: Column) -> Column:
            denied = F.lit(False)
            for back in range(REACH, 0, -1):
                before = F.get(words, at - back)
                denied = before.isin(DENIAL) | ((before != "") & denied)
            return F.when(denied & (word != ""), F.concat(F.lit(DENIED), word)).otherwise(word)

        return F.when(F.exists(words, lambda w: w.isin(DENIAL)), F.transform(words, mark)).otherwise(words)

    # As the one element of an array, the words are found once per text and not again for each word.
    return F.array_remove(F.transform(F.array(found), marked)[0], "")


def known_opinion(word: Column) -> Column:
    """1 for praise or a denied complaint, -1 for complaint or denied praise; null for other words."""
    good, bad = ([*plain, *(DENIED + w for w in turned)] for plain, turned in ((PRAISE, COMPLAINT), (COMPLAINT, PRAISE)))
    return F.when(word.isin(good), 1.0).when(word.isin(bad), -1.0)
