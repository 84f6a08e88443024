from basketline.plans.cli import main

main()
