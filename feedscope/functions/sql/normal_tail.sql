-- Part of other statements. The normal tail above the column `z` >= 0, by exp-sinh quadrature of the density.
list_sum([
    exp(sinh(step / 32) - pow(z + exp(sinh(step / 32)), 2) / 2) * cosh(step / 32) FOR step IN range(-150, 80)
]) / 32 / sqrt(2 * pi())
