from playlens.cli import main
from playlens.llm.plans import PLANS

main(plans={plan.__name__: plan for plan in PLANS})
