"""Default word lists for the quality filters."""

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    a an and are as at be but by for from had has have he in is it not of on or she that the they this to was we
    were which with you
    als auch auf aus das dem den der des die ein eine er es für im in ist mit nicht sich sie und von zu
    au avec ce dans de des du en est et il la le les ne par pas pour que qui se sur un une
    al como con de del el en es la las lo los no para por que se su un una y
    """.split())

# Common English insults.
INSULTS = tuple("""
    asshole bastard bitch clown cretin disgusting dumb dumbass idiot idiots imbecile jerk loser losers moron morons
    pathetic scum scumbag stupid trash worthless
    """.split())
